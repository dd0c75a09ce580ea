-- Every day on which a customer missed a quote visit, and what came after it.
WITH visits AS (
    SELECT tenant, customer_id, start_date::DATE AS day, status_id
    FROM appointments
    WHERE service_budget AND customer_id IS NOT NULL
), misses AS (
    SELECT tenant, customer_id, day FROM visits WHERE status_id IN (6, 8) AND day <= '2026-07-21'
    EXCEPT SELECT tenant, customer_id, day FROM visits WHERE status_id = 5
), followed AS (
    SELECT tenant, customer_id, misses.day AS missed_day,
        min(visits.day) FILTER (status_id = 5 AND visits.day BETWEEN misses.day AND '2026-07-21')
            AS returned_day,
        max(visits.day) > '2026-07-21' AS rebooked
    FROM misses JOIN visits USING (tenant, customer_id)
    GROUP BY ALL
)
SELECT tenant, customer_id, missed_day, (row_number() OVER by_day)::INT AS miss_number,
    returned_day,
    CASE
        WHEN returned_day IS NOT NULL THEN 'returned'
        WHEN lead(missed_day) OVER by_day IS NOT NULL THEN 'missed_again'
        WHEN rebooked THEN 'rebooked'
        ELSE 'call_back'
    END AS outcome,
    (coalesce(returned_day, DATE '2026-07-21') - missed_day)::INT AS days_waited
FROM followed
WINDOW by_day AS (PARTITION BY tenant, customer_id ORDER BY missed_day)
