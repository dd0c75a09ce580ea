-- Every deal row, once for each text format.
SELECT 'csv' AS file_format, * FROM deals
UNION ALL
SELECT 'json', * FROM deals
