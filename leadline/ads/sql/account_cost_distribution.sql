-- The spread of each account's costs per attendance.
-- uses: judged_ads
SELECT tenant, account_id, calibrated, count(cost) AS ads,
    count(*) FILTER (cost < 700) AS below_700, count(*) FILTER (cost > 1500) AS above_1500,
    quantile_cont(cost, 0.25) AS p25, quantile_cont(cost, 0.5) AS p50,
    quantile_cont(cost, 0.75) AS p75
FROM ad_accounts
LEFT JOIN (SELECT account_id, cost_per_attendance AS cost FROM judged_ads) USING (account_id)
GROUP BY ALL
