SELECT count(*) AS n_rows_loaded_from_archive FROM merged_months WHERE NOT added
