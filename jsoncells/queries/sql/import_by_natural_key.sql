SELECT author, link, last(line ORDER BY fetched_at, file_name, byte_offset) AS line,
       max(fetched_at) AS fetched_at, count(DISTINCT line) AS n_variants
FROM feed_lines JOIN records USING (line)
WHERE author IS NOT NULL AND link IS NOT NULL
GROUP BY author, link
