-- How far each lead can be traced.
-- uses: lead_tracking, ad_dimension
SELECT tenant, deal_id, created_at, tracked,
    CASE
        WHEN account_id IS NOT NULL THEN 'ad'
        WHEN source_id IS NOT NULL THEN 'unknown_ad'
        WHEN click_id IS NOT NULL THEN 'click_only'
        ELSE 'none'
    END AS link,
    cause
FROM lead_tracking LEFT JOIN ad_dimension USING (tenant, source_id)
