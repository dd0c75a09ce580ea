-- The length and the control total of every list of the five reports.
-- uses: daily_funnel, team_records, coverage_refresh, ad_daily_series, scoreboard_snapshot
WITH entries AS (
    SELECT tenant, 'funnel' AS kind, revenue AS amount FROM daily_funnel
    UNION ALL SELECT tenant, role, sum(if(role = 'sdr', leads, revenue))
        FROM team_records GROUP BY tenant, role, name
    UNION ALL SELECT tenant, section, leads FROM coverage_refresh
    UNION ALL SELECT tenant, 'ad', sum(spend)::BIGINT
        FROM ad_daily_series GROUP BY tenant, source_id
    UNION ALL SELECT tenant, 'verdict', spend FROM scoreboard_snapshot
), lists AS (
    FROM (
        SELECT tenant FROM deals UNION SELECT tenant FROM appointments
        UNION SELECT tenant FROM sales_orders
    ), (
        VALUES ('funnel', 'rows', 'funnel'),
            ('team', 'vendedores', 'seller'), ('team', 'sdrs', 'sdr'),
            ('team', 'avaliadores', 'evaluator'),
            ('coverage', 'dias', 'day'), ('coverage', 'meses', 'month'),
            ('coverage', 'causas_30d', 'cause')
    ) AS commercial(report, section, kind)
    UNION ALL
    FROM (
        SELECT tenant FROM deals UNION SELECT tenant FROM ad_spend
        UNION SELECT tenant FROM ad_accounts
    ), (VALUES ('ad_dataset', 'ads', 'ad'), ('snapshot', 'anuncios', 'verdict'))
)
SELECT tenant, report, section, count(entries.kind) AS entries,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS total
FROM lists LEFT JOIN entries USING (tenant, kind)
GROUP BY ALL
