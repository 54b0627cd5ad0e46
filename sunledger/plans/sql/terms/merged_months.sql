-- The months that the staged readings touch, after merging.
SELECT *, false AS added FROM archived SEMI JOIN valid_staged USING (year, month)
UNION ALL
SELECT *, true FROM new_staged
