-- The check for the run date, with its alert.
-- uses: weekly_coverage
SELECT * EXCLUDE (run_date, regressed),
    if(regressed, printf(
        'REGRESSAO: cobertura caiu de %.1f%% para %.1f%% — investigar integracao',
        previous_pct, current_pct
    ), NULL) AS alert
FROM weekly_coverage
WHERE run_date = '2026-07-21'
