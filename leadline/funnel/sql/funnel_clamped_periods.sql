-- Periods fitted to each tenant's days, with their totals.
-- uses: daily_funnel, calendar_presets
WITH fitted AS (
    SELECT tenant, period,
        greatest(first_day, least(r.start_day, last_day)) AS start_day,
        greatest(first_day, least(r.end_day, last_day)) AS end_day,
        r.start_day NOT BETWEEN first_day AND last_day
            OR r.end_day NOT BETWEEN first_day AND last_day AS clamped
    FROM (
        SELECT tenant, min(day) AS first_day, max(day) AS last_day FROM daily_funnel GROUP BY ALL
    ), (FROM calendar_presets UNION ALL SELECT 'custom', DATE '2026-03-01', DATE '2026-06-15') r
)
SELECT p.*, count(DISTINCT day) AS active_days, coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue
FROM fitted p
LEFT JOIN daily_funnel f ON f.tenant = p.tenant AND f.day BETWEEN start_day AND end_day
GROUP BY ALL
