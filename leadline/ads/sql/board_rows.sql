-- The interactive board by ad, and by creative for every choice of account and funnel type.
-- uses: judged_ads, ad_labels
WITH pooled AS (
    SELECT tenant, source_id, creative_key, account_id AS of_account, funnel_type AS of_funnel,
        count(*) AS instances,
        if(count(DISTINCT funnel_type) = 1, min(funnel_type), 'misto') AS pooled_funnel,
        first(ad_name ORDER BY source_id) AS ad_name,
        first(campaign ORDER BY source_id) AS campaign,
        first(account_id ORDER BY source_id) AS first_account,
        sum(COLUMNS('^(spend|conversations|leads|booked|attended|sales|recent_spend)$'))::BIGINT
            AS '\1',
        coalesce(DATE '2026-07-21' - min(first_spend_day), 0)::INT AS age_days
    FROM judged_ads JOIN ad_labels USING (tenant, source_id)
    WHERE spend > 0
    GROUP BY tenant, creative_key,
        GROUPING SETS ((source_id), (account_id, funnel_type), (account_id), (funnel_type), ())
), metrics AS (
    SELECT *,
        (2000 * booked + leads) // nullif(2 * leads, 0) / 10 AS booking_pct,
        (2000 * attended + booked) // nullif(2 * booked, 0) / 10 AS attendance_pct,
        if(pooled_funnel = 'mensagem' AND conversations > 0,
            (2000 * leads + conversations) // (2 * conversations) / 10, NULL) AS coverage_pct,
        (20 * spend + leads) // nullif(2 * leads, 0) / 10 AS cost_per_lead,
        ((2 * spend + attended) // nullif(2 * attended, 0))::DOUBLE AS cost_per_attendance
    FROM pooled
    WHERE spend >= 100 OR leads > 0
)
SELECT *,
    list_position([
        age_days < 21 AND leads < 150,
        coverage_pct < 40 AND conversations >= 50,
        cost_per_attendance < 700,
        cost_per_attendance <= 1500,
        cost_per_attendance IS NOT NULL,
        spend > 1500,
        true
    ], true) AS rule,
    ['graca', 'tracking', 'verde', 'amarelo', 'vermelho', 'vermelho', 'amarelo'][rule] AS verdict
FROM metrics
