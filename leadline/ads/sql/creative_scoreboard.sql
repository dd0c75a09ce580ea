-- The default board by creative.
-- uses: board_rows
SELECT tenant, creative_key, instances, pooled_funnel AS funnel_type, ad_name, campaign,
    first_account AS account_id, spend, conversations, leads, booked, attended, sales, recent_spend,
    age_days, booking_pct, attendance_pct, coverage_pct, cost_per_lead, cost_per_attendance,
    rule, verdict
FROM board_rows
WHERE coalesce(source_id, of_account, of_funnel) IS NULL
