-- Graded totals per tenant and calendar preset.
-- uses: daily_funnel, calendar_presets
SELECT *,
    100 * attended / nullif(evaluations, 0) AS attendance_pct,
    100 * closed / nullif(attended, 0) AS conversion_pct,
    revenue::DOUBLE / nullif(closed, 0) AS avg_ticket,
    if(attendance_pct >= 50, 'good', 'bad') AS attendance_band,
    if(conversion_pct >= 50, 'good', 'bad') AS conversion_band
FROM (
    SELECT p.*,
        coalesce(sum(evaluations), 0)::BIGINT AS evaluations,
        coalesce(sum(attended), 0)::BIGINT AS attended,
        coalesce(sum(closed), 0)::BIGINT AS closed,
        coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue
    FROM (FROM (SELECT DISTINCT tenant FROM daily_funnel), calendar_presets) p
    LEFT JOIN daily_funnel f ON f.tenant = p.tenant AND f.day BETWEEN start_day AND end_day
    GROUP BY ALL
)
