WITH writes AS (
    SELECT 'json_cells' AS table_name, * FROM json_cells
    UNION SELECT 'flat_cells', * FROM flat_cells
    UNION SELECT 'info_cells', * FROM info_cells
    UNION SELECT 'link_cells', * FROM link_cells
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) AS age
    FROM writes
)
SELECT table_name, family, qualifier, count(DISTINCT row_key) AS n_cells, count(*) AS n_versions,
       sum(if(age = 1, strlen(value), 0))::BIGINT AS current_bytes,
       sum(if(age > 1, strlen(value), 0))::BIGINT AS outdated_bytes,
       max(age) AS max_versions
FROM aged
GROUP BY ALL
