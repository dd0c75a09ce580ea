-- Detail rows, day totals, week subtotals and the total.
-- uses: viewed_funnel
WITH runs AS (
    SELECT *, dense_rank() OVER (PARTITION BY tenant ORDER BY day)
        - dense_rank() OVER (PARTITION BY tenant, week ORDER BY day) AS run
    FROM viewed_funnel
)
SELECT tenant, 'detail' AS level, day AS first_day, day AS last_day, product, evaluations, attended,
    closed, revenue, attendance_pct, conversion_pct,
    revenue::DOUBLE / nullif(closed, 0) AS avg_ticket
FROM viewed_funnel
UNION ALL
SELECT tenant, if(day IS NOT NULL, 'day', if(week IS NOT NULL, 'week', 'total')),
    min(day), max(day), NULL, sum(evaluations)::BIGINT, sum(attended)::BIGINT, sum(closed)::BIGINT,
    sum(revenue)::DECIMAL(28,2), 100 * sum(attended) / nullif(sum(evaluations), 0),
    100 * sum(closed) / nullif(sum(attended), 0), sum(revenue)::DOUBLE / nullif(sum(closed), 0)
FROM runs
GROUP BY tenant, GROUPING SETS ((day), (week, run), ())
