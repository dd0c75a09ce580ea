-- The points of coverage that each origin lost since the week before.
-- uses: lead_tracking
WITH recent AS (
    SELECT *, day >= '2026-07-14' AS this_week FROM lead_tracking
    WHERE day BETWEEN '2026-07-07' AND '2026-07-21'
), totals AS (
    SELECT tenant, count(*) FILTER (this_week) AS now, count(*) FILTER (NOT this_week) AS earlier
    FROM recent
    GROUP BY ALL
)
SELECT tenant, deal_origin_name AS origin,
    count(*) FILTER (this_week) AS current_untracked,
    count(*) FILTER (NOT this_week) AS previous_untracked,
    100 * current_untracked / now - 100 * previous_untracked / earlier AS points_lost
FROM recent JOIN totals USING (tenant)
WHERE NOT tracked AND now > 0 AND earlier > 0
GROUP BY tenant, origin, now, earlier
