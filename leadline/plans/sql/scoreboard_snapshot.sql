-- The material ads of the calibrated accounts.
-- uses: judged_ads
SELECT tenant, source_id, ad_name, campaign, spend, recent_spend, leads, attended, sales,
    booking_pct, attendance_pct, coverage_pct, cost_per_lead, cost_per_attendance, age_days,
    verdict, action
FROM judged_ads
WHERE on_scoreboard
