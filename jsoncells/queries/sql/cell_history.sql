WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version)
           - row_number() OVER (PARTITION BY row_key, family, qualifier, value ORDER BY version) AS island
    FROM (SELECT DISTINCT * FROM flat_cells)
)
SELECT lower(hex(row_key)) AS row_key, family, qualifier, value, min(version) AS from_version,
       lead(min(version)) OVER (PARTITION BY row_key, family, qualifier ORDER BY min(version)) AS to_version,
       count(*) AS n_writes
FROM numbered
GROUP BY numbered.row_key, family, qualifier, value, island
