-- The named periods as of 2026-07-21.
SELECT period, start_day::DATE AS start_day, end_day::DATE AS end_day
FROM (VALUES
    ('today', '2026-07-21', '2026-07-21'),
    ('yesterday', '2026-07-20', '2026-07-20'),
    ('this_week', '2026-07-19', '2026-07-21'),
    ('last_week', '2026-07-12', '2026-07-18'),
    ('last_7', '2026-07-15', '2026-07-21'),
    ('last_14', '2026-07-08', '2026-07-21'),
    ('last_28', '2026-06-24', '2026-07-21'),
    ('last_90', '2026-04-23', '2026-07-21'),
    ('this_month', '2026-07-01', '2026-07-21'),
    ('last_month', '2026-06-01', '2026-06-30'),
    ('this_year', '2026-01-01', '2026-07-21')
) AS presets(period, start_day, end_day)
