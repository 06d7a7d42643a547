SELECT date_trunc('hour', fetched_at) AS hour_start, source, count(*) AS n_lines,
       count(*) FILTER (flatten_error IS NULL) AS n_valid,
       count(*) FILTER (flatten_error = 'malformed') AS n_malformed,
       count(*) FILTER (flatten_error = 'not_object') AS n_not_object,
       count(*) FILTER (flatten_error = 'empty_object') AS n_empty_object,
       count(*) FILTER (flatten_error = 'null_value') AS n_null_value
FROM feed_lines JOIN records USING (line)
GROUP BY ALL
