-- The published funnel report holds the daily funnel.
-- uses: daily_funnel
SELECT * FROM daily_funnel
