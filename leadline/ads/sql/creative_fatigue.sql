-- Unit costs per creative and week since its launch.
-- uses: ad_daily_series, ad_dimension, ad_labels
WITH launches AS (
    SELECT tenant, source_id, creative_key,
        min(first_spend_day) OVER (PARTITION BY tenant, creative_key) AS launch
    FROM ad_dimension JOIN ad_labels USING (tenant, source_id)
), weeks AS (
    SELECT tenant, creative_key, ((day - launch) // 7)::INT AS age_week,
        sum(spend)::BIGINT AS spend, sum(leads)::BIGINT AS leads, sum(attended)::BIGINT AS attended
    FROM ad_daily_series JOIN launches USING (tenant, source_id)
    WHERE day >= launch
    GROUP BY ALL
)
SELECT *,
    if(least(spend, leads) > 0, spend / leads, NULL) AS cost_per_lead,
    if(least(spend, attended) > 0, spend / attended, NULL) AS cost_per_attendance,
    cost_per_lead / arg_min(cost_per_lead, age_week) OVER (PARTITION BY tenant, creative_key)
        AS cost_index
FROM weeks
