WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n FROM (SELECT DISTINCT source, line FROM feed_lines)
)
SELECT a.source AS source_a, b.source AS source_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_common, count(*) / least(a.n, b.n) AS overlap
FROM holdings AS a JOIN holdings AS b ON a.line = b.line AND a.source < b.source
GROUP BY a.source, b.source, a.n, b.n
