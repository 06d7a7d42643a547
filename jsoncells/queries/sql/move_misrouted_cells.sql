WITH placed AS (
    SELECT *, CASE WHEN family != 'data' THEN found_in WHEN qualifier = 'link' THEN 'link' ELSE 'info' END AS route
    FROM (SELECT 'info' AS found_in, * FROM info_now UNION ALL SELECT 'link', * FROM link_now)
)
SELECT route, row_key, family, qualifier, last(value ORDER BY version, found_in = route) AS value
FROM placed
GROUP BY route, row_key, family, qualifier
