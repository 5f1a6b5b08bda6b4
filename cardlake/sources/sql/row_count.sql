SELECT count(*) AS n_rows FROM lake_rows
