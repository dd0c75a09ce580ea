-- Totals and rates of the four named products.
-- uses: daily_funnel, viewed_funnel
SELECT *,
    100 * attended / nullif(evaluations, 0) AS attendance_pct,
    100 * closed / nullif(attended, 0) AS conversion_pct,
    revenue::DOUBLE / nullif(closed, 0) AS avg_ticket
FROM (
    SELECT tenant, product,
        coalesce(sum(evaluations), 0)::BIGINT AS evaluations,
        coalesce(sum(attended), 0)::BIGINT AS attended,
        coalesce(sum(closed), 0)::BIGINT AS closed,
        coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue
    FROM (
        SELECT DISTINCT tenant, unnest(['Lentes', 'Protocolo', 'HOF', 'Implante']) AS product
        FROM daily_funnel
    )
    LEFT JOIN viewed_funnel USING (tenant, product)
    GROUP BY ALL
)
