SELECT count(*) AS n_rows_after_merging FROM merged_months
