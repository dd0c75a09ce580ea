-- Spend and conversations per ad and retained day.
-- uses: media_days
SELECT * FROM media_days WHERE day BETWEEN '2026-03-13' AND '2026-07-21'
