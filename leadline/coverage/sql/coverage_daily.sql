-- Coverage of each recent day.
-- uses: coverage_days
SELECT *, printf('%.1f', 100 * tracked / leads)::DOUBLE AS coverage_pct
FROM coverage_days
WHERE day BETWEEN '2026-06-21' AND '2026-07-21'
