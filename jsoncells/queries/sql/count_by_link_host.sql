WITH authorities AS (
    SELECT value, regexp_extract(value, '^[A-Za-z]+://(?:[^/?#]*@)?([^/?#]*)', 1) AS authority
    FROM link_now
    WHERE family = 'data' AND qualifier = 'link'
)
SELECT nullif(translate(regexp_replace(authority, ':[0-9]*$', ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
       count(*) AS n_rows, count(DISTINCT value) AS n_links
FROM authorities
GROUP BY host
