-- The daily budget that follows from this week's and last week's verdict.
-- uses: weekly_judgements
SELECT tenant, source_id, now.verdict, earlier.verdict AS previous_verdict,
    CASE now.verdict
        WHEN 'verde' THEN 1.2
        WHEN 'vermelho' THEN if(earlier.verdict = 'vermelho', 0, 0.5)
        ELSE 1
    END::DOUBLE AS factor,
    greatest(now.recent_spend, 0) / 8 AS current_daily, current_daily * factor AS planned_daily
FROM (FROM weekly_judgements WHERE on_scoreboard AND run_date = '2026-07-21') now
LEFT JOIN (FROM weekly_judgements WHERE on_scoreboard AND run_date = '2026-07-14') earlier
    USING (tenant, source_id)
