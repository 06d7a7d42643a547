SELECT md5(line) AS row_key, line, count(*) AS n_deliveries, count(DISTINCT file_name) AS n_files,
       count(DISTINCT source) AS n_sources, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM deliveries
GROUP BY line
HAVING count(*) > 1
