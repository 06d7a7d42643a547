WITH pairs AS (
    SELECT a.value AS author, l.value AS link, count(*) AS n
    FROM info_now AS a
    LEFT JOIN link_now AS l ON l.row_key = a.row_key AND l.family = 'data' AND l.qualifier = 'link'
    WHERE a.family = 'data' AND a.qualifier = 'author'
    GROUP BY ALL
)
SELECT author, sum(n)::BIGINT AS n_records, sum(if(link IS NULL, n, 0))::BIGINT AS n_without_link,
       count(link) AS n_links, first(link ORDER BY n DESC, link) FILTER (link IS NOT NULL) AS top_link,
       max(if(link IS NULL, 0, n)) AS top_link_n
FROM pairs
GROUP BY author
