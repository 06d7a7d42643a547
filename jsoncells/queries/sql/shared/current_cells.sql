-- Each cell table at its highest versions, with row keys in hex.
all_now AS (
    SELECT table_name, lower(hex(row_key)) AS row_key, family, qualifier,
           arg_max(value, version) AS value, max(version) AS version
    FROM (
        SELECT 'json' AS table_name, * FROM json_cells
        UNION ALL SELECT 'flat', * FROM flat_cells
        UNION ALL SELECT 'info', * FROM info_cells
        UNION ALL SELECT 'link', * FROM link_cells
    )
    GROUP BY ALL
),
json_now AS (SELECT * EXCLUDE (table_name) FROM all_now WHERE table_name = 'json'),
flat_now AS (SELECT * EXCLUDE (table_name) FROM all_now WHERE table_name = 'flat'),
info_now AS (SELECT * EXCLUDE (table_name) FROM all_now WHERE table_name = 'info'),
link_now AS (SELECT * EXCLUDE (table_name) FROM all_now WHERE table_name = 'link'),
record_writes AS (
    SELECT lower(hex(row_key)) AS row_key, value AS line, version
    FROM json_cells
    WHERE family = 'data' AND qualifier = 'json'
),
stored_lines AS (
    SELECT row_key, arg_max(line, version) AS line, max(version) AS version FROM record_writes GROUP BY row_key
),
january_lines AS (
    SELECT row_key, arg_max(line, version) AS line FROM record_writes WHERE version <= 1706745600000000 GROUP BY row_key
),
incoming_lines AS (SELECT DISTINCT md5(line) AS row_key, line FROM feed_lines),
deliveries AS (SELECT DISTINCT * FROM feed_lines),
winning_puts AS (
    SELECT lower(hex(row_key)) AS row_key, family, qualifier, value, put_at, put_id
    FROM cell_puts
    WHERE octet_length(row_key) > 0 AND family != '' AND qualifier != '' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY put_at DESC, put_id DESC) = 1
)
