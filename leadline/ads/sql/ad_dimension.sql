-- One row per known ad, from its greatest account.
-- uses: listed_spend
SELECT tenant, source_id, account_id, account_name, calibrated,
    max(ad_name) AS ad_name, max(ad_campaign_name) AS campaign,
    min(date) FILTER (total_spent > 0) AS first_spend_day,
    max(date) FILTER (total_spent > 0) AS last_spend_day
FROM (FROM listed_spend QUALIFY account_id = max(account_id) OVER (PARTITION BY tenant, source_id))
GROUP BY ALL
