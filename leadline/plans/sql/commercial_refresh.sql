-- The length of every published list, after a first run and after a second that changes nothing.
-- uses: daily_funnel, team_records, coverage_refresh
WITH entries AS (
    SELECT tenant, 'funnel' AS kind FROM daily_funnel
    UNION ALL SELECT tenant, role FROM team_records GROUP BY tenant, role, name
    UNION ALL SELECT tenant, section FROM coverage_refresh
), sections(report, section, kind) AS (
    VALUES ('funnel', 'rows', 'funnel'),
        ('team', 'vendedores', 'seller'), ('team', 'sdrs', 'sdr'),
        ('team', 'avaliadores', 'evaluator'),
        ('coverage', 'dias', 'day'), ('coverage', 'meses', 'month'),
        ('coverage', 'causas_30d', 'cause')
), tenants AS (
    SELECT tenant FROM deals UNION SELECT tenant FROM appointments
    UNION SELECT tenant FROM sales_orders
)
SELECT run, tenant, report, section, count(entries.kind) AS entries, run = 1 AS published
FROM (FROM (VALUES (1), (2)) AS runs(run), tenants, sections)
LEFT JOIN entries USING (tenant, kind)
GROUP BY ALL
