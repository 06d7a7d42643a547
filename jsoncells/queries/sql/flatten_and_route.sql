SELECT route, row_key, family, qualifier, coalesce(flattened.value, targets.value) AS value
FROM (SELECT 'info' AS route, * FROM info_now UNION ALL SELECT 'link', * FROM link_now) AS targets
FULL JOIN flattened USING (route, row_key, family, qualifier)
