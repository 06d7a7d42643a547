SELECT * FROM (
    SELECT 'count' AS job, row_key, line AS value, count_error AS error FROM stored_records
    UNION ALL
    SELECT 'flatten', row_key, line, flatten_error FROM stored_records
    UNION ALL
    SELECT 'route_strict', row_key, line, coalesce(flatten_error, if(has_link AND n_fields > 1, NULL, 'missing_route'))
    FROM stored_records
)
WHERE error IS NOT NULL
