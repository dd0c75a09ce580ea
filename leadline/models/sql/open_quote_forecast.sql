-- Each attended but unsold lead's chance of still closing, and its expected revenue.
-- uses: most_advanced_deals
WITH quotes AS (
    SELECT tenant, deal_id, source_id, total_price,
        coalesce(converted_at::DATE <= '2026-07-21', false) AS sold,
        greatest(CASE WHEN sold THEN converted_at::DATE ELSE DATE '2026-07-21' END
            - customer_appointment_date::DATE, 0)::INT AS wait
    FROM most_advanced_deals
    WHERE customer_appointment_status_id = 5 AND customer_appointment_date::DATE <= '2026-07-21'
), rates AS (
    SELECT tenant, day, count(*) FILTER (sold AND wait = day) / count(*) AS rate
    FROM (SELECT DISTINCT tenant, wait AS day FROM quotes WHERE sold) JOIN quotes USING (tenant)
    WHERE wait >= day
    GROUP BY tenant, day
), tickets AS (
    SELECT tenant, avg(total_price) AS avg_ticket
    FROM quotes WHERE sold AND total_price > 0 GROUP BY tenant
), chances AS (
    SELECT quotes.tenant, deal_id, source_id, wait AS days_open,
        1 - coalesce(product(1 - rate), 1) AS probability
    FROM quotes LEFT JOIN rates ON rates.tenant = quotes.tenant AND day > wait
    WHERE NOT sold
    GROUP BY ALL
)
SELECT chances.*, avg_ticket, probability * avg_ticket AS expected_revenue
FROM chances LEFT JOIN tickets USING (tenant)
