-- The customers whose deals and valid orders add up differently.
-- uses: valid_orders
SELECT coalesce(d.tenant, o.tenant) AS tenant,
    coalesce(d.customer_id, o.customer_id) AS customer_id,
    if(o.tenant IS NULL, 'deals_only', if(d.tenant IS NULL, 'orders_only', 'amounts_differ'))
        AS kind,
    coalesce(d.amount, 0)::DECIMAL(28,2) AS deal_revenue,
    coalesce(o.amount, 0)::DECIMAL(28,2) AS order_revenue,
    (deal_revenue - order_revenue)::DECIMAL(28,2) AS difference
FROM (
    SELECT tenant, customer_id, sum(total_price) AS amount FROM deals
    WHERE converted_at::DATE BETWEEN '2026-01-01' AND '2026-07-21' GROUP BY ALL
) d
FULL JOIN (
    SELECT tenant, customer_id, sum(total_price) AS amount FROM valid_orders
    WHERE created_at::DATE BETWEEN '2026-01-01' AND '2026-07-21' GROUP BY ALL
) o ON o.tenant = d.tenant AND o.customer_id IS NOT DISTINCT FROM d.customer_id
WHERE difference <> 0
