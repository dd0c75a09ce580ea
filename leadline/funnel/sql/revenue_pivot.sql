-- Whole units of revenue per day, with a column per product.
-- uses: viewed_funnel
SELECT tenant, day,
    coalesce(max(units) FILTER (product = 'Lentes'), 0) AS lentes,
    coalesce(max(units) FILTER (product = 'Protocolo'), 0) AS protocolo,
    coalesce(max(units) FILTER (product = 'HOF'), 0) AS hof,
    coalesce(max(units) FILTER (product = 'Implante'), 0) AS implante,
    coalesce(max(units) FILTER (product = 'Outros'), 0) AS outros
FROM (SELECT *, floor(revenue + 0.5)::BIGINT AS units FROM viewed_funnel)
GROUP BY ALL
