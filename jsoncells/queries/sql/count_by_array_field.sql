SELECT element ->> '$' AS tag, count(DISTINCT row_key) AS n_records, count(DISTINCT author) AS n_authors
FROM (
    SELECT row_key, author, unnest(json_extract(item, '$[*]')) AS element
    FROM stored_records JOIN members USING (line)
    WHERE field = 'tags' AND json_type = 'array'
)
WHERE json_type(element) = 'VARCHAR'
GROUP BY tag
