SELECT count(*) AS n_rows_loaded FROM normalised
