-- The active ads on the run date, with the advice that goes with each rule.
-- uses: weekly_judgements, ad_daily_series
SELECT *, [
    printf('EM APRENDIZADO (%dd / %d leads) — nao julgar', age_days, leads),
    printf('COBERTURA %.1f%% — corrigir tracking antes de julgar', coverage_pct),
    'ESCALAR +20%',
    'MANTER',
    'CORTAR 50% (pausar se 2a semana vermelha)',
    'ZERO comparecimentos com gasto relevante — cortar/pausar',
    'Amostra insuficiente — observar',
    'Gasto recente apenas (fora da janela) — aguardar maturacao'
][rule] AS action
FROM weekly_judgements SEMI JOIN ad_daily_series USING (tenant, source_id)
WHERE run_date = '2026-07-21'
