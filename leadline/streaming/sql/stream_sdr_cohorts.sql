-- Leads and their outcomes per SDR and month, once all changes are applied.
-- uses: updated_deals
SELECT tenant, employee_name AS name, date_trunc('month', created_at)::DATE AS month,
    count(*) AS leads, count(customer_appointment_date) AS booked,
    count(*) FILTER (customer_appointment_status_id = 5) AS attended,
    count(converted_at) AS converted
FROM updated_deals
WHERE created_at::DATE BETWEEN '2026-01-01' AND '2026-07-21'
    AND NOT contains(lower(employee_name), 'administrador')
GROUP BY ALL
