SELECT ['source_day', 'source', 'day', 'total'][grouping(source, day) + 1] AS level, source, day,
       count(*) AS n_lines, count(DISTINCT line) AS n_distinct, count(parse_error) AS n_broken,
       count(author) AS n_countable, count(*) - count(flatten_error) AS n_flattenable
FROM (SELECT *, fetched_at::DATE AS day FROM deliveries JOIN records USING (line))
GROUP BY CUBE (source, day)
HAVING count(*) > 0
