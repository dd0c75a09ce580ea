-- The days and products whose closings differ once the deal updates are applied.
-- uses: daily_funnel, attendance_daily, quote_visits, updated_deals
WITH closings AS (
    SELECT d.tenant, d.converted_at::DATE AS day, coalesce(v.product, 'Outros') AS product,
        count(DISTINCT deal_id) AS closed, sum(total_price) AS revenue
    FROM updated_deals d
    LEFT JOIN (FROM quote_visits WHERE is_evaluation OR contains(lower(service_name), 'implant')) v
        ON v.tenant = d.tenant
        AND v.customer_id = d.customer_id
        AND v.day = d.customer_appointment_date::DATE
    WHERE d.converted_at::DATE BETWEEN '2026-04-22' AND '2026-07-21'
    GROUP BY ALL
), restated AS (
    SELECT tenant, day, product, coalesce(closed, 0) AS closed,
        coalesce(revenue, 0)::DECIMAL(28,2) AS revenue
    FROM attendance_daily FULL JOIN closings USING (tenant, day, product)
)
SELECT tenant, day, product,
    if(b.closed IS NULL, 'added', if(a.closed IS NULL, 'removed', 'changed')) AS change,
    b.closed AS closed_before, a.closed AS closed_after,
    b.revenue AS revenue_before, a.revenue AS revenue_after
FROM daily_funnel b FULL JOIN restated a USING (tenant, day, product)
WHERE product IS NOT NULL
    AND (a.closed IS DISTINCT FROM b.closed OR a.revenue IS DISTINCT FROM b.revenue)
