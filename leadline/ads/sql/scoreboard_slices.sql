-- The creative board's summary per choice of account and funnel type.
-- uses: board_rows
SELECT b.tenant, of_account AS account_id, of_funnel AS funnel_type, count(*) AS creatives,
    count(*) FILTER (verdict = 'verde') AS to_scale,
    count(*) FILTER (verdict = 'vermelho') AS to_cut,
    sum(spend)::BIGINT AS spend, sum(leads)::BIGINT AS leads,
    sum(attended)::BIGINT AS attended, sum(sales)::BIGINT AS sales,
    sum(spend) / nullif(sum(attended), 0) AS cost_per_attendance,
    calibrated IS NOT TRUE AS directional
FROM board_rows b LEFT JOIN ad_accounts a ON a.account_id = b.of_account
WHERE source_id IS NULL
GROUP BY b.tenant, of_account, of_funnel, calibrated
