-- Each closed deal row, once per telling visit of its customer on the booked day.
-- uses: quote_visits
SELECT d.tenant, d.deal_id, d.converted_at::DATE AS day, v.start_date AS visit_at,
    coalesce(v.product, 'Outros') AS product, d.total_price
FROM deals d
LEFT JOIN (FROM quote_visits WHERE is_evaluation OR contains(lower(service_name), 'implant')) v
    ON v.tenant = d.tenant
    AND v.customer_id = d.customer_id
    AND v.day = d.customer_appointment_date::DATE
WHERE d.converted_at::DATE BETWEEN '2026-04-22' AND '2026-07-21'
