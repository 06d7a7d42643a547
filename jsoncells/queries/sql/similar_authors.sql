WITH sized AS (SELECT *, count(*) OVER (PARTITION BY author) AS n FROM edges)
SELECT a.author AS author_a, b.author AS author_b, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.link = b.link AND a.author < b.author
GROUP BY a.author, b.author, a.n, b.n
HAVING n_common >= 2 AND similarity >= 0.25
