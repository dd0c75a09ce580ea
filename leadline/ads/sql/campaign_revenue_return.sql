-- Spend against revenue per campaign and month of the lead.
-- uses: ad_daily_series, ad_dimension, lead_cohorts_daily
SELECT *,
    if(spend > 0, revenue::DOUBLE / spend, NULL) AS return_on_spend,
    if(least(spend, sales) > 0, spend / sales, NULL) AS cost_per_sale
FROM (
    SELECT tenant, account_id, campaign, date_trunc('month', day)::DATE AS month,
        sum(s.spend)::BIGINT AS spend, sum(s.leads)::BIGINT AS leads,
        sum(s.attended)::BIGINT AS attended, sum(s.sales)::BIGINT AS sales,
        coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue
    FROM ad_daily_series s
    JOIN ad_dimension USING (tenant, source_id)
    LEFT JOIN lead_cohorts_daily USING (tenant, source_id, day)
    GROUP BY ALL
)
