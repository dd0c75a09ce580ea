-- The four headline coverage figures.
-- uses: coverage_refresh
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, section ORDER BY label DESC) AS place
    FROM coverage_refresh
), totals AS (
    SELECT p.tenant, period, coalesce(sum(leads), 0)::BIGINT AS leads,
        coalesce(sum(tracked), 0)::BIGINT AS tracked,
        coalesce(if(period = 'latest_month', max(coverage_pct), 100 * sum(tracked) / sum(leads)), 0)
            AS coverage_pct
    FROM (
        FROM (SELECT DISTINCT tenant FROM coverage_refresh WHERE section = 'month'), (VALUES
            ('last_7', 'day', 2, 8), ('last_30', 'day', 1, 999),
            ('latest_month', 'month', 1, 1), ('year', 'month', 1, 999)
        ) AS periods(period, section, newest, oldest)
    ) p
    LEFT JOIN numbered n
        ON n.tenant = p.tenant AND n.section = p.section AND place BETWEEN newest AND oldest
    GROUP BY p.tenant, period
)
SELECT *, CASE
    WHEN period = 'year' THEN NULL
    WHEN coverage_pct >= 75 THEN 'green'
    WHEN coverage_pct >= 60 THEN 'yellow'
    ELSE 'red'
END AS band
FROM totals
