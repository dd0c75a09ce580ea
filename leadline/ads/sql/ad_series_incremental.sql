-- The ad series computed afresh on the updated deals.
-- uses: media_days, updated_deals, ad_dimension
WITH cohorts AS (
    SELECT tenant, source_id, created_at::DATE AS day,
        count(*) AS leads, count(customer_appointment_date) AS booked,
        count(*) FILTER (customer_appointment_status_id = 5) AS attended,
        count(converted_at) AS sales
    FROM updated_deals SEMI JOIN ad_dimension USING (tenant, source_id)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT tenant, source_id, day, coalesce(spend, 0) AS spend,
        coalesce(conversations, 0) AS conversations, coalesce(leads, 0) AS leads,
        coalesce(booked, 0) AS booked, coalesce(attended, 0) AS attended,
        coalesce(sales, 0) AS sales
    FROM media_days FULL JOIN cohorts USING (tenant, source_id, day)
    WHERE day BETWEEN '2026-03-13' AND '2026-07-21'
)
QUALIFY max(greatest(spend, leads)) OVER (PARTITION BY tenant, source_id) > 0
