-- Every pair of an attended quote visit and its valid order.
-- uses: valid_orders
SELECT tenant, order_id, employee_name, start_date, created_at, total_price
FROM appointments JOIN valid_orders USING (tenant, order_id)
WHERE service_budget AND status_id = 5 AND employee_name IS NOT NULL
