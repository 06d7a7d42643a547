WITH info AS (SELECT row_key, qualifier = 'link' AS is_link FROM info_now WHERE family = 'data'),
link AS (SELECT row_key, qualifier = 'link' AS is_link FROM link_now WHERE family = 'data')
SELECT row_key, problem, count(*) AS n_cells
FROM (
    SELECT row_key, 'no_link' AS problem FROM info
    WHERE NOT is_link AND row_key NOT IN (SELECT row_key FROM link WHERE is_link)
    UNION ALL
    SELECT row_key, 'no_info' FROM link WHERE is_link AND row_key NOT IN (SELECT row_key FROM info WHERE NOT is_link)
    UNION ALL
    SELECT row_key, 'link_in_info' FROM info WHERE is_link
    UNION ALL
    SELECT row_key, 'info_in_link' FROM link WHERE NOT is_link
)
GROUP BY ALL
