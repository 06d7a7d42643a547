WITH tallies AS (
    SELECT row_key,
           count(*) FILTER (flattened.value = held.value) AS n_equal,
           count(*) FILTER (flattened.value != held.value) AS n_different,
           count(*) FILTER (held.value IS NULL) AS n_missing,
           count(*) FILTER (flattened.value IS NULL) AS n_extra
    FROM flattened FULL JOIN (SELECT * FROM flat_now WHERE family = 'data') AS held USING (row_key, qualifier)
    GROUP BY row_key
)
SELECT row_key,
       CASE WHEN line IS NULL THEN 'orphan'
            WHEN flatten_error IS NOT NULL THEN 'rejected'
            WHEN n_equal + n_different + n_extra = 0 THEN 'not_flattened'
            WHEN n_different + n_missing + n_extra = 0 THEN 'in_step'
            ELSE 'stale' END AS status,
       n_equal, n_different, n_missing, n_extra
FROM tallies LEFT JOIN stored_records USING (row_key)
