-- Retained leads whose ad id is not that of a known ad.
-- uses: lead_cohorts_daily, ad_dimension
SELECT tenant, source_id, if(spent, 'unlisted_account', 'no_spend_record') AS reason,
    sum(leads)::BIGINT AS leads, sum(booked)::BIGINT AS booked,
    sum(attended)::BIGINT AS attended, sum(sales)::BIGINT AS sales
FROM (FROM lead_cohorts_daily ANTI JOIN ad_dimension USING (tenant, source_id))
LEFT JOIN (SELECT DISTINCT tenant, source_id, true AS spent FROM ad_spend) USING (tenant, source_id)
GROUP BY ALL
