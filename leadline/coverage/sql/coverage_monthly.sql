-- Coverage of each month of the year.
-- uses: coverage_days
SELECT tenant, date_trunc('month', day)::DATE AS month,
    sum(leads)::BIGINT AS leads, sum(tracked)::BIGINT AS tracked,
    printf('%.1f', 100 * sum(tracked) / sum(leads))::DOUBLE AS coverage_pct
FROM coverage_days
WHERE day BETWEEN '2026-01-01' AND '2026-07-21'
GROUP BY ALL
