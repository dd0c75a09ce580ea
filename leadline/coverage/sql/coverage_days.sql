-- Leads and tracked leads per day.
-- uses: lead_tracking
SELECT tenant, day, count(*) AS leads, count(*) FILTER (tracked) AS tracked
FROM lead_tracking
WHERE day IS NOT NULL
GROUP BY ALL
