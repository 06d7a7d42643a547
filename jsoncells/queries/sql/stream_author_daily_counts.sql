SELECT posted::DATE AS day, author, count(*) AS n
FROM incoming_lines JOIN records USING (line)
WHERE author IS NOT NULL AND posted IS NOT NULL
GROUP BY ALL
