-- Stretches of consecutive days under 70% coverage.
-- uses: coverage_days
SELECT tenant, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
    sum(leads)::BIGINT AS leads, sum(tracked)::BIGINT AS tracked,
    100 * sum(tracked) / sum(leads) AS coverage_pct,
    ((85 * sum(leads) + 99) // 100 - sum(tracked))::BIGINT AS shortfall
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY tenant ORDER BY day)::INT AS run
    FROM coverage_days
    WHERE 10 * tracked < 7 * leads
)
GROUP BY tenant, run
