SELECT row_key, 'data' AS family, field AS qualifier, value
FROM stored_records JOIN members USING (line)
WHERE has_null AND json_type != 'null'
