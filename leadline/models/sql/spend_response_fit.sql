-- Each ad's least-squares line of daily leads on spend.
-- uses: ad_daily_series
SELECT tenant, source_id, count(*) AS days, avg(spend) AS mean_spend, avg(leads) AS mean_leads,
    (days * sum(spend * leads) - sum(spend) * sum(leads))
        / (days * sum(spend * spend) - sum(spend) * sum(spend)) AS slope,
    mean_leads - slope * mean_spend AS intercept,
    intercept + slope * 1.2 * mean_spend AS scaled_leads
FROM ad_daily_series
WHERE spend > 0
GROUP BY tenant, source_id
HAVING count(*) >= 14 AND count(DISTINCT spend) > 1
