-- The check for every day of the year so far.
-- uses: weekly_coverage
SELECT * FROM weekly_coverage WHERE run_date BETWEEN '2026-01-01' AND '2026-07-21'
