-- Each role's totals and rates.
-- uses: team_standings
SELECT *,
    if(sales = 0, 0, revenue::DOUBLE / sales) AS avg_ticket,
    if(leads = 0, 0, 100 * booked / leads) AS booking_pct,
    CASE role
        WHEN 'sdr' THEN if(booked = 0, 0, 100 * attended / booked)
        WHEN 'evaluator' THEN if(evaluations = 0, 0, 100 * attended / evaluations)
    END AS attendance_pct,
    if(attended = 0, 0, 100 * converted / attended) AS conversion_pct
FROM (
    SELECT tenant, role, count(*) AS people,
        sum(sales)::BIGINT AS sales, sum(customer_months)::BIGINT AS customer_months,
        sum(leads)::BIGINT AS leads, sum(booked)::BIGINT AS booked,
        sum(evaluations)::BIGINT AS evaluations, sum(attended)::BIGINT AS attended,
        sum(converted)::BIGINT AS converted, sum(revenue)::DECIMAL(28,2) AS revenue
    FROM team_standings
    GROUP BY ALL
)
