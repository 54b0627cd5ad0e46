SELECT 1 AS attempt, count(*) AS n_rows_appended, count(*) > 0 AS wrote FROM new_staged
UNION ALL
SELECT 2, 0, false
