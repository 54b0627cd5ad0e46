SELECT * FROM archived UNION ALL SELECT * FROM new_staged
