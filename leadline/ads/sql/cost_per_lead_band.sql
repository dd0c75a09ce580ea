-- The board's ads outside the normal band of cost per lead.
-- uses: ad_board
SELECT tenant, source_id, funnel_type,
    if(cost_per_lead IS NULL, 'no_leads', if(cost_per_lead < 14, 'below', 'above')) AS side,
    spend, leads, cost_per_lead,
    sum(spend) OVER peers / nullif(sum(leads) OVER peers, 0) AS peer_cost_per_lead, verdict
FROM ad_board
WINDOW peers AS (
    PARTITION BY tenant, funnel_type
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY (cost_per_lead BETWEEN 14 AND 22) IS NOT TRUE
