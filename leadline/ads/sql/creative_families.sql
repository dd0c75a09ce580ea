-- Ads connected through the creative keys that they have had.
-- uses: creative_keys
WITH RECURSIVE ad_keys AS (
    SELECT DISTINCT tenant, source_id, creative_key FROM ad_spend JOIN creative_keys USING (ad_name)
), renames AS (
    SELECT DISTINCT tenant, a.creative_key, b.creative_key AS other_key
    FROM ad_keys a JOIN ad_keys b USING (tenant, source_id)
), reached(tenant, creative_key, least_id) AS (
    SELECT tenant, creative_key, min(source_id) FROM ad_keys GROUP BY ALL
    UNION
    SELECT tenant, other_key, least_id FROM reached JOIN renames USING (tenant, creative_key)
), members AS (
    SELECT tenant, source_id, coalesce(min(least_id), source_id) AS family_id
    FROM (SELECT DISTINCT tenant, source_id FROM ad_spend WHERE source_id IS NOT NULL)
    LEFT JOIN ad_keys USING (tenant, source_id)
    LEFT JOIN reached USING (tenant, creative_key)
    GROUP BY tenant, source_id
)
SELECT * FROM members
JOIN (
    SELECT tenant, family_id, count(DISTINCT source_id) AS family_ads,
        count(DISTINCT creative_key) AS family_keys,
        coalesce(sum(total_spent), 0)::DECIMAL(28,2) AS family_spend
    FROM ad_spend JOIN members USING (tenant, source_id) LEFT JOIN creative_keys USING (ad_name)
    GROUP BY ALL
) USING (tenant, family_id)
