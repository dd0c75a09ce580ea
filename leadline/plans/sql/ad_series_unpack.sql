-- The ad series with each ad's account and creative.
-- uses: ad_daily_series, ad_dimension, ad_labels
SELECT tenant, source_id, account_id, creative_key, (day - DATE '2026-03-13')::INT AS day_offset,
    day, spend, conversations, leads, booked, attended, sales
FROM ad_daily_series
JOIN ad_dimension USING (tenant, source_id)
JOIN ad_labels USING (tenant, source_id)
