-- The board's totals per verdict and over all.
-- uses: ad_board
SELECT v.tenant, v.verdict, count(source_id) AS ads,
    coalesce(sum(spend), 0)::BIGINT AS spend, coalesce(sum(leads), 0)::BIGINT AS leads,
    coalesce(sum(attended), 0)::BIGINT AS attended, coalesce(sum(sales), 0)::BIGINT AS sales,
    sum(spend) / nullif(sum(attended), 0) AS cost_per_attendance
FROM (
    SELECT DISTINCT tenant,
        unnest(['vermelho', 'tracking', 'verde', 'amarelo', 'graca', 'all']) AS verdict
    FROM ad_accounts
) v
LEFT JOIN ad_board b ON b.tenant = v.tenant AND v.verdict IN (b.verdict, 'all')
GROUP BY v.tenant, v.verdict
