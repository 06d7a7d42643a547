SELECT count(*) AS n_rows, count(*) AS n_cols, count(author) AS n_valid, count(count_error) AS n_error
FROM stored_records
