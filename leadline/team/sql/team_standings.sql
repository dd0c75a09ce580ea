-- Each person's totals and place for the months of the last 90 days.
-- uses: team_records
SELECT *,
    row_number() OVER (PARTITION BY tenant, role ORDER BY score DESC, listed)::INT AS position,
    coalesce(score::DOUBLE / nullif(max(score) OVER (PARTITION BY tenant, role), 0), 0)
        AS share_of_leader
FROM (
    SELECT tenant, role, name, position AS listed,
        sum(sales)::BIGINT AS sales, sum(customers)::BIGINT AS customer_months,
        sum(leads)::BIGINT AS leads, sum(booked)::BIGINT AS booked,
        sum(evaluations)::BIGINT AS evaluations, sum(attended)::BIGINT AS attended,
        sum(converted)::BIGINT AS converted, sum(revenue)::DECIMAL(28,2) AS revenue,
        sum(CASE role WHEN 'seller' THEN revenue WHEN 'sdr' THEN booked ELSE converted END) AS score
    FROM team_records
    WHERE month >= '2026-04'
    GROUP BY ALL
)
