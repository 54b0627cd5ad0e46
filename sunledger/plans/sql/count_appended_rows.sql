SELECT count(*) AS n_rows_appended FROM new_staged
