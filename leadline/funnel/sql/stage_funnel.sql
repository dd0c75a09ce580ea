-- The three stages of the named products, as shares of the first.
-- uses: daily_funnel, viewed_funnel
SELECT tenant, ['evaluations', 'attended', 'closed'][position] AS stage, position,
    coalesce(totals[position], 0)::BIGINT AS total,
    100 * total / coalesce(nullif(totals[1], 0), 1) AS pct
FROM (
    SELECT tenant, [sum(evaluations), sum(attended), sum(closed)] AS totals
    FROM (SELECT DISTINCT tenant FROM daily_funnel)
    LEFT JOIN (FROM viewed_funnel WHERE product IS DISTINCT FROM 'Outros') USING (tenant)
    GROUP BY tenant
), (VALUES (1), (2), (3)) AS stages(position)
