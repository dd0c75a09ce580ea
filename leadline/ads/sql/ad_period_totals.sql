-- Each ad's totals for the date presets that hold any of its days.
-- uses: ad_daily_series
SELECT tenant, source_id, period, start_day::DATE AS start_day, end_day::DATE AS end_day,
    sum(spend)::BIGINT AS spend, sum(conversations)::BIGINT AS conversations,
    sum(leads)::BIGINT AS leads, sum(booked)::BIGINT AS booked,
    sum(attended)::BIGINT AS attended, sum(sales)::BIGINT AS sales
FROM ad_daily_series
JOIN (VALUES
    ('matured', '2026-06-30', '2026-07-13'),
    ('today', '2026-07-21', '2026-07-21'),
    ('yesterday', '2026-07-20', '2026-07-20'),
    ('last_7', '2026-07-14', '2026-07-21'),
    ('last_14', '2026-07-07', '2026-07-21'),
    ('last_30', '2026-06-21', '2026-07-21'),
    ('last_90', '2026-04-22', '2026-07-21'),
    ('this_month', '2026-07-01', '2026-07-21'),
    ('last_month', '2026-06-01', '2026-06-30'),
    ('maximum', '2026-03-13', '2026-07-21')
) AS presets(period, start_day, end_day) ON day BETWEEN start_day::DATE AND end_day::DATE
GROUP BY ALL
