WITH posts AS (
    SELECT author, posted,
           posted > lag(posted) OVER (PARTITION BY author ORDER BY posted) + INTERVAL 1800 SECOND AS opens
    FROM incoming_lines JOIN records USING (line)
    WHERE author IS NOT NULL AND posted IS NOT NULL
)
SELECT author, min(posted) AS started_at, max(posted) AS ended_at, count(*) AS n
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author ORDER BY posted) AS session_no FROM posts)
GROUP BY author, session_no
