-- Outcomes of each month's leads by age in days.
SELECT tenant, date_trunc('month', day)::DATE AS month, age_days, count(*) AS leads,
    count(*) FILTER (
        customer_appointment_status_id = 5 AND customer_appointment_date::DATE <= day + age_days
    ) AS attended,
    count(*) FILTER (converted_at::DATE <= day + age_days) AS converted,
    100 * attended / leads AS attended_pct, 100 * converted / leads AS converted_pct
FROM (SELECT *, created_at::DATE AS day, unnest(range(31))::INT AS age_days FROM deals)
WHERE day + age_days <= '2026-07-21'
GROUP BY tenant, month, age_days
