-- The days, months and causes of the coverage report.
-- uses: coverage_daily, coverage_monthly, untracked_causes
SELECT tenant, 'day' AS section, strftime(day, '%Y-%m-%d') AS label, leads, tracked, coverage_pct
FROM coverage_daily
UNION ALL
SELECT tenant, 'month', strftime(month, '%Y-%m'), leads, tracked, coverage_pct FROM coverage_monthly
UNION ALL
SELECT tenant, 'cause', cause, leads, NULL, NULL FROM untracked_causes
