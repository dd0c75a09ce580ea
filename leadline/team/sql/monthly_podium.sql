-- The top three of each role and month, with their place a month earlier.
-- uses: team_records
WITH places AS (
    SELECT tenant, role, month, name,
        sum(CASE role WHEN 'seller' THEN revenue WHEN 'sdr' THEN booked ELSE converted END)
            AS score,
        row_number() OVER (PARTITION BY tenant, role, month ORDER BY score DESC, position) AS place
    FROM team_records
    GROUP BY tenant, role, month, name, position
)
SELECT p.tenant, p.role, p.month, p.place::INT AS position, p.name,
    p.score::DECIMAL(28,2) AS score, earlier.place::INT AS previous_position
FROM places p
LEFT JOIN places earlier
    ON earlier.tenant = p.tenant AND earlier.role = p.role AND earlier.name = p.name
    AND earlier.month = strftime((p.month || '-01')::DATE - 1, '%Y-%m')
WHERE p.place <= 3
