SELECT author,
       count(earlier.line) AS n_before,
       count(*) FILTER (earlier.line IS NULL) AS n_gained,
       count(*) FILTER (present.line IS NULL) AS n_lost,
       count(present.line) AS n_after
FROM (SELECT * FROM january_lines JOIN records USING (line)) AS earlier
FULL JOIN stored_records AS present USING (row_key, author)
WHERE author IS NOT NULL
GROUP BY author
