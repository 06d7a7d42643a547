SELECT DISTINCT lower(hex(a.row_key)) AS row_key, a.version AS info_version, a.value AS author,
       l.version AS link_version, l.value AS link
FROM info_cells AS a
LEFT JOIN link_cells AS l
    ON l.row_key = a.row_key AND l.family = 'data' AND l.qualifier = 'link'
    AND l.version - a.version BETWEEN 0 AND 60000000
WHERE a.family = 'data' AND a.qualifier = 'author'
