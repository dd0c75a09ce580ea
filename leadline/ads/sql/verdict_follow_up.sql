-- Each rule's decisions, beside the week before and the matured week after them.
-- uses: scoreboard_backfill, media_days
WITH decisions AS (
    FROM scoreboard_backfill WHERE run_date <= '2026-07-06'
), spent AS (
    SELECT tenant, source_id, run_date,
        sum(if(run_date - day BETWEEN 1 AND 7, media_days.spend, 0)) AS before,
        sum(if(day - run_date BETWEEN 1 AND 7, media_days.spend, 0)) AS after
    FROM decisions JOIN media_days USING (tenant, source_id)
    GROUP BY ALL
), brought AS (
    SELECT tenant, source_id, run_date, count(*) AS new_leads,
        count(*) FILTER (customer_appointment_status_id = 5) AS came, count(converted_at) AS sold
    FROM decisions JOIN deals USING (tenant, source_id)
    WHERE created_at::DATE - run_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT tenant, rule, verdict, count(*) AS decisions, count(DISTINCT source_id) AS ads,
    count(*) FILTER (after <= 0) AS stopped,
    count(*) FILTER (after > 0 AND after > before) AS raised,
    count(*) FILTER (after > 0 AND after < before) AS lowered,
    count(*) FILTER (after > 0 AND after = before) AS unchanged,
    sum(before)::BIGINT AS spend_before, sum(after)::BIGINT AS spend_after,
    coalesce(sum(new_leads), 0)::BIGINT AS leads_after,
    coalesce(sum(came), 0)::BIGINT AS attended_after, coalesce(sum(sold), 0)::BIGINT AS sales_after,
    if(sum(spend) > 0 AND sum(attended) > 0, sum(spend) / sum(attended), NULL) AS judged_cost,
    if(spend_after > 0 AND attended_after > 0, spend_after / attended_after, NULL) AS cost_after
FROM decisions
JOIN spent USING (tenant, source_id, run_date)
LEFT JOIN brought USING (tenant, source_id, run_date)
GROUP BY tenant, rule, verdict
