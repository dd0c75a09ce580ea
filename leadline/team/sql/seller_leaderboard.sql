-- Sellers by revenue.
-- uses: team_standings
SELECT tenant, name, position, position <= 3 AS podium, sales, revenue, customer_months,
    revenue::DOUBLE / sales AS avg_ticket, share_of_leader
FROM team_standings
WHERE role = 'seller'
