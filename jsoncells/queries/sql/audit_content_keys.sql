SELECT row_key, md5(line) AS content_key,
       row_key IN (SELECT row_key FROM record_writes WHERE row_key = md5(line)) AS was_edited,
       md5(line) IN (SELECT row_key FROM stored_lines WHERE row_key = md5(line)) AS has_twin
FROM stored_lines
WHERE row_key != md5(line)
