-- Each active ad with its series as JSON text.
-- uses: ad_daily_series, ad_dimension, ad_labels
SELECT tenant, source_id, account_id, account_name, ad_name, campaign, creative_key,
    first_spend_day, last_spend_day,
    '{' || string_agg(printf(
        '"%d":[%d,%d,%d,%d,%d,%d]',
        day - DATE '2026-03-13', spend, conversations, leads, booked, attended, sales
    ), ',' ORDER BY day) || '}' AS series
FROM ad_daily_series
JOIN ad_dimension USING (tenant, source_id)
JOIN ad_labels USING (tenant, source_id)
GROUP BY ALL
