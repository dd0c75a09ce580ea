-- The ad ids behind at least 1% of their tenant's leads with an id.
SELECT tenant, source_id, sum(count(*)) OVER (PARTITION BY tenant)::BIGINT AS tenant_leads,
    count(*) AS estimated_leads
FROM deals
WHERE source_id IS NOT NULL
GROUP BY tenant, source_id
QUALIFY 100 * estimated_leads >= tenant_leads
