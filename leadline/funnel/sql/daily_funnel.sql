-- Evaluations, attendance, closings and revenue per day and product.
-- uses: attendance_daily, closings_daily
WITH filled AS (
    SELECT tenant, day, product,
        if(product IS NULL, 0, coalesce(evaluations, 0)) AS evaluations,
        if(product IS NULL, 0, coalesce(attended, 0)) AS attended,
        coalesce(closed, 0) AS closed,
        coalesce(revenue, 0)::DECIMAL(28,2) AS revenue
    FROM attendance_daily FULL JOIN closings_daily USING (tenant, day, product)
)
SELECT tenant, day, product, evaluations, attended,
    (2000 * attended + evaluations) // nullif(2 * evaluations, 0) / 10 AS attendance_pct,
    closed,
    (2000 * nullif(closed, 0) + attended) // nullif(2 * attended, 0) / 10 AS conversion_pct,
    revenue
FROM filled
