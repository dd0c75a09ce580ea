-- The scoreboard of every Monday.
-- uses: weekly_judgements
SELECT tenant, run_date, source_id, spend, recent_spend, leads, attended, age_days,
    cost_per_attendance, rule, verdict
FROM weekly_judgements
WHERE on_scoreboard AND isodow(run_date) = 1
