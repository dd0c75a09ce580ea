-- Every red Monday with its streak.
-- uses: scoreboard_backfill
WITH red AS (
    SELECT *, run_date - 7 * row_number() OVER (
        PARTITION BY tenant, source_id ORDER BY run_date
    )::INT AS streak
    FROM scoreboard_backfill
    WHERE verdict = 'vermelho'
), dated AS (
    SELECT *, min(run_date) OVER (PARTITION BY tenant, source_id, streak) AS red_since FROM red
)
SELECT r.tenant, r.source_id, r.run_date, ((r.run_date - red_since) // 7 + 1)::INT AS red_weeks,
    red_since, p.verdict AS previous_verdict, if(red_weeks = 1, 'cut', 'pause') AS decision,
    r.recent_spend
FROM dated r
LEFT JOIN scoreboard_backfill p
    ON p.tenant = r.tenant AND p.source_id = r.source_id AND p.run_date = r.run_date - 7
