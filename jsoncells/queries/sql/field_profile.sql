SELECT field, count(*) AS n_records,
       count(*) / (SELECT count(*) FROM stored_records WHERE parse_error IS NULL) AS share,
       count(*) FILTER (json_type = 'string') AS n_string,
       count(*) FILTER (json_type = 'number') AS n_number,
       count(*) FILTER (json_type = 'boolean') AS n_boolean,
       count(*) FILTER (json_type = 'null') AS n_null,
       count(*) FILTER (json_type = 'array') AS n_array,
       count(*) FILTER (json_type = 'object') AS n_object
FROM stored_lines JOIN members USING (line)
GROUP BY field
