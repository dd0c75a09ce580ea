-- Coverage of every day with leads.
-- uses: coverage_days
SELECT *, printf('%.1f', 100 * tracked / leads)::DOUBLE AS coverage_pct,
    10 * tracked < 7 * leads AS below_alert
FROM coverage_days
