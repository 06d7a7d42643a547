SELECT row_key, family, qualifier, coalesce(flattened.value, flat_now.value) AS value
FROM flat_now FULL JOIN flattened USING (row_key, family, qualifier)
