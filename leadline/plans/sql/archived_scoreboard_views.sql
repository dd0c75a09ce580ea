-- The board of every preset and choice of account, by the clock of the dataset of 14 July.
-- uses: media_days, ad_dimension, ad_labels
WITH periods(period, start_day, end_day) AS (
    VALUES ('matured', DATE '2026-06-23', DATE '2026-07-06'),
        ('today', '2026-07-14', '2026-07-14'), ('yesterday', '2026-07-13', '2026-07-13'),
        ('last_7', '2026-07-07', '2026-07-14'), ('last_14', '2026-06-30', '2026-07-14'),
        ('last_30', '2026-06-14', '2026-07-14'), ('last_90', '2026-04-15', '2026-07-14'),
        ('this_month', '2026-07-01', '2026-07-14'), ('last_month', '2026-06-01', '2026-06-30'),
        ('maximum', '2026-03-06', '2026-07-14')
), facts AS (
    SELECT tenant, source_id, day, spend, conversations, 0 AS leads, 0 AS attended, 0 AS sales
    FROM media_days
    UNION ALL
    SELECT tenant, source_id, created_at::DATE, 0, 0, 1,
        if(customer_appointment_status_id = 5, 1, 0), if(converted_at IS NULL, 0, 1)
    FROM deals
), totals AS (
    SELECT tenant, source_id, period, start_day, end_day,
        sum(COLUMNS('^(spend|conversations|leads|attended|sales)$'))
            FILTER (day BETWEEN start_day AND end_day)::BIGINT AS '\1',
        sum(if(day BETWEEN '2026-07-07' AND '2026-07-14', spend, 0))::BIGINT AS recent_spend
    FROM facts, periods
    GROUP BY tenant, source_id, period, start_day, end_day
), judged AS (
    SELECT *, coalesce(DATE '2026-07-14' - first_spend_day, 0)::INT AS age_days,
        if(funnel_type = 'mensagem' AND conversations > 0,
            (2000 * leads + conversations) // (2 * conversations) / 10, NULL) AS coverage_pct,
        ((2 * spend + attended) // nullif(2 * attended, 0))::DOUBLE AS cost_per_attendance,
        list_position([
            age_days < 21 AND leads < 150,
            coverage_pct < 40 AND conversations >= 50,
            cost_per_attendance < 700,
            cost_per_attendance <= 1500,
            cost_per_attendance IS NOT NULL,
            spend > 1500,
            true
        ], true) AS rule,
        ['graca', 'tracking', 'verde', 'amarelo', 'vermelho', 'vermelho', 'amarelo'][rule]
            AS verdict,
        list_position(['vermelho', 'tracking', 'verde', 'amarelo', 'graca'], verdict) AS urgency
    FROM totals JOIN ad_dimension USING (tenant, source_id) JOIN ad_labels USING (tenant, source_id)
    WHERE spend >= 100 OR spend > 0 AND leads > 0
)
SELECT tenant, period, selected_account, source_id, DATE '2026-07-14' AS dataset_date, start_day,
    end_day,
    row_number() OVER (
        PARTITION BY tenant, period, selected_account ORDER BY spend DESC, urgency, source_id
    )::INT AS position,
    spend, recent_spend, leads, attended, sales, age_days, coverage_pct, cost_per_attendance, rule,
    verdict, selected_account IS NULL OR NOT calibrated AS directional
FROM judged, unnest([account_id, NULL]) AS choices(selected_account)
