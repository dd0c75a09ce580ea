-- Every known ad's metrics and verdict on each Monday of the year, the run date and a week before.
-- uses: ad_dimension, media_days
WITH run_dates AS (
    SELECT DATE '2026-01-05' + 7 * range::INT AS run_date FROM range(29)
    UNION ALL VALUES (DATE '2026-07-14'), (DATE '2026-07-21')
), media AS (
    SELECT tenant, source_id, run_date,
        sum(spend) FILTER (day < run_date - 7) AS spend,
        sum(conversations) FILTER (day < run_date - 7) AS conversations,
        sum(spend) FILTER (day >= run_date - 7) AS recent_spend
    FROM media_days JOIN run_dates ON day BETWEEN run_date - 21 AND run_date
    GROUP BY ALL
), outcomes AS (
    SELECT tenant, source_id, run_date,
        count(*) AS leads, count(customer_appointment_date) AS booked,
        count(*) FILTER (customer_appointment_status_id = 5) AS attended,
        count(converted_at) AS sales
    FROM deals JOIN run_dates ON created_at::DATE BETWEEN run_date - 21 AND run_date - 8
    GROUP BY ALL
), totals AS (
    SELECT ads.*, coalesce(
        COLUMNS('^(spend|conversations|leads|booked|attended|sales|recent_spend)$'), 0
    )::BIGINT AS '\1'
    FROM (FROM ad_dimension, run_dates) ads
    LEFT JOIN media USING (tenant, source_id, run_date)
    LEFT JOIN outcomes USING (tenant, source_id, run_date)
), metrics AS (
    SELECT *, coalesce(run_date - first_spend_day, 0)::INT AS age_days,
        if(leads > 0, printf('%.1f', 100 * booked / leads), NULL)::DOUBLE AS booking_pct,
        if(booked > 0, printf('%.1f', 100 * attended / booked), NULL)::DOUBLE AS attendance_pct,
        if(conversations > 0, printf('%.1f', 100 * leads / conversations), NULL)::DOUBLE
            AS coverage_pct,
        if(least(spend, leads) > 0, printf('%.1f', spend / leads), NULL)::DOUBLE AS cost_per_lead,
        if(least(spend, attended) > 0, round_even(spend / attended, 0), NULL) AS cost_per_attendance
    FROM totals
)
SELECT *,
    list_position([
        age_days < 21 AND leads < 150,
        coverage_pct < 40 AND conversations >= 50,
        cost_per_attendance < 700,
        cost_per_attendance <= 1500,
        cost_per_attendance IS NOT NULL,
        spend > 1500 AND attended = 0,
        spend > 0,
        true
    ], true) AS rule,
    ['graca', 'tracking', 'verde', 'amarelo', 'vermelho', 'vermelho', 'amarelo', 'graca'][rule]
        AS verdict,
    calibrated AND (recent_spend > 50 OR spend > 300) AS on_scoreboard
FROM metrics
