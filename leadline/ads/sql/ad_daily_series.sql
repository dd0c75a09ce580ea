-- The retained days of the known, active ads.
-- uses: media_days, lead_cohorts_daily, ad_dimension
SELECT * FROM (
    SELECT tenant, source_id, day, coalesce(spend, 0) AS spend,
        coalesce(conversations, 0) AS conversations, coalesce(leads, 0) AS leads,
        coalesce(booked, 0) AS booked, coalesce(attended, 0) AS attended,
        coalesce(sales, 0) AS sales
    FROM media_days FULL JOIN lead_cohorts_daily USING (tenant, source_id, day)
    WHERE day BETWEEN '2026-03-13' AND '2026-07-21'
) SEMI JOIN ad_dimension USING (tenant, source_id)
QUALIFY max(greatest(spend, leads)) OVER (PARTITION BY tenant, source_id) > 0
