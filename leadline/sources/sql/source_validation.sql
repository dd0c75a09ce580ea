-- Faulty rows per tenant, table and rule.
WITH faults AS (
    SELECT tenant, 'deals' AS table_name, unnest([
        if(created_at IS NULL, 'missing_date', NULL),
        if(copy > 1, 'repeated_row', NULL),
        if(count_if(copy = 1) OVER (PARTITION BY tenant, deal_id) > 1, 'conflicting_id', NULL),
        if(total_price < 0, 'negative_amount', NULL),
        if(converted_at < created_at, 'converted_before_created', NULL),
        if(customer_appointment_status_id = 5 AND customer_appointment_date IS NULL,
            'attended_unbooked', NULL)
    ]) AS rule
    FROM (SELECT *, row_number() OVER (PARTITION BY d) AS copy FROM deals d)
    UNION ALL
    SELECT tenant, 'sales_orders', unnest([
        if(created_at IS NULL, 'missing_date', NULL),
        if(copy > 1, 'repeated_row', NULL),
        if(count_if(copy = 1) OVER (PARTITION BY tenant, order_id) > 1, 'conflicting_id', NULL),
        if(total_price < 0, 'negative_amount', NULL)
    ])
    FROM (SELECT *, row_number() OVER (PARTITION BY o) AS copy FROM sales_orders o)
    UNION ALL
    SELECT tenant, 'appointments', unnest([
        if(start_date IS NULL, 'missing_date', NULL),
        if(copy > 1, 'repeated_row', NULL),
        if(order_id IS NOT NULL AND found IS NULL, 'unknown_order', NULL)
    ])
    FROM (SELECT *, row_number() OVER (PARTITION BY a) AS copy FROM appointments a)
    LEFT JOIN (SELECT DISTINCT tenant, order_id, true AS found FROM sales_orders)
        USING (tenant, order_id)
    UNION ALL
    SELECT tenant, 'ad_spend', unnest([
        if(date IS NULL, 'missing_date', NULL),
        if(copy > 1, 'repeated_row', NULL),
        if(source_id IS NULL OR account_id IS NULL, 'missing_id', NULL),
        if(total_spent < 0, 'negative_amount', NULL)
    ])
    FROM (SELECT *, row_number() OVER (PARTITION BY s) AS copy FROM ad_spend s)
)
SELECT tenant, table_name, rule, count(*) AS bad_rows
FROM faults
WHERE rule IS NOT NULL
GROUP BY ALL
