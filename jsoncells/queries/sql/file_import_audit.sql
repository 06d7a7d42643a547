WITH verdicts AS (
    SELECT file_name,
           md5(line) IN (SELECT row_key FROM record_writes) AS is_stored,
           row_number() OVER (PARTITION BY line ORDER BY fetched_at, file_name, byte_offset) = 1 AS is_first
    FROM deliveries
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (is_stored) AS n_stored,
       count(*) FILTER (NOT is_stored AND is_first) AS n_new,
       count(*) FILTER (NOT is_stored AND NOT is_first) AS n_repeated
FROM verdicts
GROUP BY file_name
