-- Each distinct deal row.
SELECT DISTINCT * FROM deals
