-- Reported closings beside those that remain when each deal counts once.
-- uses: deal_product_attribution
SELECT tenant, day, product,
    count(DISTINCT deal_id) AS reported_closed,
    coalesce(sum(total_price), 0)::DECIMAL(28,2) AS reported_revenue,
    count(*) FILTER (kept) AS closed,
    coalesce(sum(total_price) FILTER (kept), 0)::DECIMAL(28,2) AS revenue,
    (reported_revenue - revenue)::DECIMAL(28,2) AS overstated
FROM (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY tenant, deal_id
        ORDER BY day DESC,
            list_position(['Lentes', 'Protocolo', 'HOF', 'Implante', 'Outros'], product),
            total_price DESC
    ) AS kept
    FROM deal_product_attribution
)
GROUP BY tenant, day, product
