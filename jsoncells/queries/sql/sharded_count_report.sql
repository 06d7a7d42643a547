SELECT link, count(*) AS n, row_number() OVER (ORDER BY link) AS position
FROM stored_records
WHERE link IS NOT NULL
GROUP BY link
