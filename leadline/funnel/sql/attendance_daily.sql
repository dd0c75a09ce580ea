-- Evaluations, attendances and no-shows per day and product.
-- uses: quote_visits
SELECT tenant, day, product, count(*) AS evaluations,
    count(*) FILTER (status_id = 5) AS attended,
    count(*) FILTER (status_id IN (6, 8)) AS no_shows
FROM quote_visits
WHERE is_evaluation AND day BETWEEN '2026-04-22' AND '2026-07-21'
GROUP BY ALL
