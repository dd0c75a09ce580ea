-- Each tenant's summary of the weekly ad refresh.
-- uses: judged_ads, coverage_regression
SELECT tenant, DATE '2026-06-30' AS window_start, DATE '2026-07-13' AS window_end,
    count(source_id) AS dataset_ads, count(*) FILTER (on_scoreboard) AS ads,
    coalesce(sum(spend) FILTER (on_scoreboard), 0)::BIGINT AS spend,
    coalesce(sum(attended) FILTER (on_scoreboard), 0)::BIGINT AS attended,
    coalesce(sum(sales) FILTER (on_scoreboard), 0)::BIGINT AS sales,
    current_pct, previous_pct, alert
FROM (
    SELECT tenant FROM deals UNION SELECT tenant FROM ad_spend UNION SELECT tenant FROM ad_accounts
)
LEFT JOIN judged_ads USING (tenant)
LEFT JOIN coverage_regression USING (tenant)
GROUP BY ALL
