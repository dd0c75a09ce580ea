-- Closed deals and revenue per day and product.
-- uses: deal_product_attribution
SELECT tenant, day, product, count(DISTINCT deal_id) AS closed,
    coalesce(sum(total_price), 0)::DECIMAL(28,2) AS revenue
FROM deal_product_attribution
GROUP BY ALL
