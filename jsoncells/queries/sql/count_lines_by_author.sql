SELECT author, count(DISTINCT line) AS n, count(*) AS n_lines
FROM feed_lines JOIN records USING (line)
WHERE author IS NOT NULL
GROUP BY author
