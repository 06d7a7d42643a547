SELECT author, row_number() OVER (PARTITION BY author ORDER BY version DESC, row_key) AS position, row_key, version
FROM stored_records
WHERE author IS NOT NULL
