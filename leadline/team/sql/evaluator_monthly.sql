-- Pairs of a quote visit and a row of its order, per evaluator and month.
SELECT tenant, employee_name AS name, date_trunc('month', start_date)::DATE AS month,
    count(*) AS evaluations, count(*) FILTER (came) AS attended,
    count(*) FILTER (came AND live AND total_price > 0) AS converted,
    coalesce(sum(total_price) FILTER (came AND live), 0)::DECIMAL(28,2) AS revenue
FROM (SELECT *, status_id = 5 AS came FROM appointments WHERE service_budget)
LEFT JOIN (SELECT *, status <> 'CANCELED' AND status <> 'ABANDONMENT' AS live FROM sales_orders)
    USING (tenant, order_id)
WHERE employee_name IS NOT NULL AND start_date::DATE BETWEEN '2026-01-01' AND '2026-07-21'
GROUP BY ALL
