-- Percentiles of the days between stages, per origin.
SELECT tenant, origin, stage, count(*) AS cases, avg(days) AS mean_days,
    list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
    list(days ORDER BY days)[(75 * count(*) + 99) // 100] AS p75_days,
    list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_days
FROM (
    SELECT tenant, deal_origin_name AS origin,
        unnest(['lead_to_visit', 'visit_to_sale', 'lead_to_sale']) AS stage,
        unnest([visited - created, sold - visited, sold - created])::INT AS days
    FROM (
        SELECT *, created_at::DATE AS created, converted_at::DATE AS sold,
            if(customer_appointment_status_id = 5, customer_appointment_date::DATE, NULL) AS visited
        FROM deals
    )
)
WHERE days >= 0
GROUP BY tenant, origin, stage
