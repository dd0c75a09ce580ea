-- The monthly records of the qualifying people, with each person's place on their roster.
-- uses: seller_monthly, sdr_monthly, evaluator_monthly
WITH records AS (
    SELECT * REPLACE (regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name)
    FROM (
        SELECT 'seller' AS role, * FROM seller_monthly
        UNION ALL BY NAME SELECT 'sdr' AS role, * FROM sdr_monthly
        UNION ALL BY NAME SELECT 'evaluator' AS role, * FROM evaluator_monthly
    )
), people AS (
    SELECT tenant, role, name, row_number() OVER (
        PARTITION BY tenant, role
        ORDER BY sum(CASE role WHEN 'seller' THEN revenue WHEN 'sdr' THEN leads ELSE converted END)
            DESC, name
    )::INT AS position
    FROM records
    GROUP BY tenant, role, name
    HAVING CASE role
        WHEN 'seller' THEN sum(revenue) >= 50000
        WHEN 'sdr' THEN sum(leads) >= 5
        ELSE sum(attended) >= 5
    END
)
SELECT tenant, role, position, name, strftime(month, '%Y-%m') AS month,
    sales, customers, leads, booked, evaluations, attended, converted, revenue
FROM records JOIN people USING (tenant, role, name)
