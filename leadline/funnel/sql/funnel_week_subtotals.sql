-- Each product's banded totals per run of one week of the month.
-- uses: viewed_funnel
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, product ORDER BY day)
        - row_number() OVER (PARTITION BY tenant, product, week ORDER BY day) AS run
    FROM viewed_funnel
    WHERE product IS NOT NULL
), totals AS (
    SELECT tenant, product, min(day) AS first_day, max(day) AS last_day, week,
        sum(evaluations)::BIGINT AS evaluations, sum(attended)::BIGINT AS attended,
        sum(closed)::BIGINT AS closed, sum(revenue)::DECIMAL(28,2) AS revenue
    FROM runs
    GROUP BY tenant, product, week, run
)
SELECT *,
    100 * attended / nullif(evaluations, 0) AS attendance_pct,
    100 * closed / nullif(attended, 0) AS conversion_pct,
    revenue::DOUBLE / nullif(closed, 0) AS avg_ticket,
    if(attendance_pct <= 25, 'low', if(attendance_pct >= 50, 'high', 'middle')) AS attendance_band,
    if(conversion_pct <= 40, 'low', if(conversion_pct >= 60, 'high', 'middle')) AS conversion_band
FROM totals
