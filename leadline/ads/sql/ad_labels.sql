-- Each ad's creative and funnel type.
-- uses: ad_dimension, creative_keys
SELECT tenant, source_id, coalesce(creative_key, '(sem nome)') AS creative_key,
    CASE
        WHEN regexp_matches(upper(campaign), 'CADASTRO|TYPEBO') THEN 'cadastro'
        WHEN regexp_matches(upper(campaign), '\[MSG|MSG\]|WHAT|DIRECT') THEN 'mensagem'
        ELSE 'outros'
    END AS funnel_type
FROM ad_dimension LEFT JOIN creative_keys USING (ad_name)
