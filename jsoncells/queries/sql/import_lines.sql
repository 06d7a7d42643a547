SELECT row_key, family, qualifier, coalesce(line, value) AS value
FROM json_now
FULL JOIN (SELECT *, 'data' AS family, 'json' AS qualifier FROM incoming_lines) USING (row_key, family, qualifier)
