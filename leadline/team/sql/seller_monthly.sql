-- Orders, revenue and customers per seller and month.
-- uses: valid_orders
SELECT tenant, seller_name AS name, date_trunc('month', created_at)::DATE AS month,
    count(DISTINCT order_id) AS sales, sum(total_price)::DECIMAL(28,2) AS revenue,
    count(DISTINCT customer_id) AS customers
FROM valid_orders
WHERE created_at::DATE BETWEEN '2026-01-01' AND '2026-07-21'
    AND NOT regexp_matches(lower(seller_name), 'cl.*nica|renegocia|administrador', 's')
GROUP BY ALL
