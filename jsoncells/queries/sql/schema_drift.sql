WITH used AS (
    SELECT source, line, fetched_at::DATE AS day,
           min(day) OVER (PARTITION BY source) AS began, max(day) OVER (PARTITION BY source) AS ended
    FROM feed_lines JOIN parsed USING (line)
    WHERE source IS NOT NULL AND parse_error IS NULL
)
SELECT source, field, json_type, min(day) AS first_day, max(day) AS last_day, count(DISTINCT line) AS n,
       min(began) < min(day) AS appeared, max(ended) > max(day) AS vanished
FROM used JOIN members USING (line)
GROUP BY source, field, json_type
HAVING appeared OR vanished
