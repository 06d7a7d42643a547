SELECT day, row_number() OVER (PARTITION BY day ORDER BY n_authors DESC, n_records DESC, link)::INTEGER AS position,
       link, n_authors, n_records
FROM (
    SELECT posted::DATE AS day, link, count(DISTINCT author) AS n_authors, count(*) AS n_records
    FROM stored_records
    WHERE author IS NOT NULL AND link IS NOT NULL AND posted IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
