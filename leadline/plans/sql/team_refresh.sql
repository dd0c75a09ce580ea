-- The published team report holds the qualifying people's records.
-- uses: team_records
SELECT * FROM team_records
