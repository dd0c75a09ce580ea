-- Evaluators by conversions.
-- uses: team_standings
SELECT tenant, name, position, position <= 3 AS podium, evaluations, attended, converted, revenue,
    if(attended = 0, 0, 100 * converted / attended) AS conversion_pct,
    if(conversion_pct <= 35, 'low', if(conversion_pct >= 55, 'high', 'middle')) AS conversion_band,
    share_of_leader
FROM team_standings
WHERE role = 'evaluator'
