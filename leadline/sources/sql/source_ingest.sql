-- Rows and money per fact table, tenant and month.
SELECT table_name, tenant, date_trunc('month', dated)::DATE AS month,
    count(*) AS row_count, sum(amount)::DECIMAL(28,2) AS amount
FROM (
    SELECT 'deals' AS table_name, tenant, created_at AS dated, total_price AS amount FROM deals
    UNION ALL SELECT 'appointments', tenant, start_date, NULL FROM appointments
    UNION ALL SELECT 'sales_orders', tenant, created_at, total_price FROM sales_orders
    UNION ALL SELECT 'ad_spend', tenant, date, total_spent FROM ad_spend
)
GROUP BY ALL
