-- Each ad's place by every sort key, in both directions.
-- uses: ad_board
SELECT tenant, source_id, sort_key,
    row_number() OVER (PARTITION BY tenant, sort_key ORDER BY amount DESC, urgency, source_id)::INT
        AS descending_position,
    row_number() OVER (PARTITION BY tenant, sort_key ORDER BY amount, urgency, source_id)::INT
        AS ascending_position
FROM (
    SELECT tenant, source_id, urgency,
        unnest(['spend', 'recent_spend', 'leads', 'attended', 'sales',
            'cost_per_attendance', 'cost_per_lead', 'coverage_pct']) AS sort_key,
        unnest([spend, recent_spend, leads, attended, sales, coalesce(cost_per_attendance, 1e300),
            coalesce(cost_per_lead, -1), coalesce(coverage_pct, -1)]) AS amount
    FROM ad_board
)
