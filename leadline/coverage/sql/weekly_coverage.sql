-- The week-on-week check for every tenant and every day that the data or the year spans.
-- uses: coverage_days
WITH run_dates AS (
    SELECT unnest(generate_series(
        least(min(day), DATE '2026-01-01'), greatest(max(day), DATE '2026-07-21'), INTERVAL 1 DAY
    ))::DATE AS run_date
    FROM coverage_days
)
SELECT r.tenant, run_date,
    coalesce(sum(leads) FILTER (day >= run_date - 7), 0)::BIGINT AS current_leads,
    coalesce(sum(leads) FILTER (day < run_date - 7), 0)::BIGINT AS previous_leads,
    printf('%.1f', 100 * sum(tracked) FILTER (day >= run_date - 7) / current_leads)::DOUBLE
        AS current_pct,
    printf('%.1f', 100 * sum(tracked) FILTER (day < run_date - 7) / previous_leads)::DOUBLE
        AS previous_pct,
    coalesce(previous_pct::DECIMAL(4,1) - current_pct::DECIMAL(4,1) > 10, false) AS regressed
FROM (FROM (SELECT DISTINCT tenant FROM deals), run_dates) r
LEFT JOIN coverage_days d ON d.tenant = r.tenant AND day BETWEEN run_date - 14 AND run_date
GROUP BY r.tenant, run_date
