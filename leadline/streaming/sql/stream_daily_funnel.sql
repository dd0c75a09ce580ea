-- The streams end at the batch result.
-- uses: daily_funnel
SELECT * FROM daily_funnel
