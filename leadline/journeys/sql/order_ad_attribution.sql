-- Each valid order with the latest earlier lead of its customer that names an ad.
-- uses: valid_orders
SELECT o.tenant, o.order_id, o.created_at, o.total_price, d.deal_id, d.source_id,
    (o.created_at::DATE - d.created_at::DATE)::INT AS days_since_lead
FROM valid_orders o
ASOF LEFT JOIN (
    SELECT * FROM deals
    WHERE source_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant, customer_id, created_at ORDER BY deal_id DESC, source_id DESC
    ) = 1
) d ON d.tenant = o.tenant AND d.customer_id = o.customer_id AND o.created_at >= d.created_at
