-- Recent untracked leads per cause.
-- uses: lead_tracking
SELECT tenant, cause,
    row_number() OVER (PARTITION BY tenant ORDER BY count(*) DESC, cause)::INT AS position,
    count(*) AS leads, 100 * count(*) / sum(count(*)) OVER (PARTITION BY tenant) AS share_pct
FROM lead_tracking
WHERE NOT tracked AND day BETWEEN '2026-06-21' AND '2026-07-21'
GROUP BY tenant, cause
