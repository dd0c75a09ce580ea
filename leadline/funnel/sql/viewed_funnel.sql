-- The funnel's last 90 days, with the week of the month.
-- uses: daily_funnel
SELECT *, least(ceil(dayofmonth(day) / 7), 4)::INT AS week
FROM daily_funnel
WHERE day >= '2026-04-23'
