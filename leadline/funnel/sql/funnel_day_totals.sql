-- Each product's day beside the whole day.
-- uses: viewed_funnel
SELECT tenant, product, day, closed, revenue, day_closed, day_revenue
FROM viewed_funnel
JOIN (
    SELECT tenant, day, sum(closed)::BIGINT AS day_closed,
        sum(revenue)::DECIMAL(28,2) AS day_revenue
    FROM viewed_funnel
    GROUP BY ALL
) USING (tenant, day)
WHERE product IS NOT NULL
