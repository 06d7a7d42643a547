SELECT row_key, family, qualifier, coalesce(flattened.value, json_now.value) AS value
FROM json_now FULL JOIN flattened USING (row_key, family, qualifier)
