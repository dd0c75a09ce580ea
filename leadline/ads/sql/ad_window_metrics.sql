-- Each active ad's matured window and what follows from it.
-- uses: judged_ads
SELECT tenant, source_id, spend, conversations, leads, booked, attended, sales, recent_spend,
    age_days, booking_pct, attendance_pct, coverage_pct, cost_per_lead, cost_per_attendance
FROM judged_ads
