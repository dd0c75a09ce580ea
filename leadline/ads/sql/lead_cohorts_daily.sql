-- Retained leads and their outcomes per ad id and day.
SELECT tenant, source_id, created_at::DATE AS day,
    count(*) AS leads, count(customer_appointment_date) AS booked,
    count(*) FILTER (customer_appointment_status_id = 5) AS attended,
    count(converted_at) AS sales,
    coalesce(sum(total_price) FILTER (converted_at IS NOT NULL), 0)::DECIMAL(28,2) AS revenue
FROM deals
WHERE source_id IS NOT NULL AND day BETWEEN '2026-03-13' AND '2026-07-21'
GROUP BY ALL
