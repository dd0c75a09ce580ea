-- The orders that count as sales.
SELECT * FROM sales_orders
WHERE total_price > 0 AND status <> 'CANCELED' AND status <> 'ABANDONMENT'
