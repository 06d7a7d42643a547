-- Every distinct text, parsed and judged. DuckDB lets trailing commas and NaN pass, so those are sought separately.
parsed AS (
    SELECT line, CASE
        WHEN NOT json_valid(line) THEN 'malformed'
        WHEN regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN 'malformed'
        WHEN NOT regexp_matches(line, '^\s*\{') THEN 'not_object' END AS parse_error
    FROM (SELECT line FROM record_writes UNION SELECT line FROM feed_lines)
),
last_members AS (
    SELECT line, member.key AS field, member.value AS item,
        CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM parsed, json_each(CASE WHEN parse_error IS NULL THEN line END) AS member
    QUALIFY row_number() OVER (PARTITION BY md5(line), member.key ORDER BY member.id DESC) = 1
),
members AS (
    SELECT *, CASE WHEN json_type = 'string' THEN item ->> '$' ELSE array_to_string([
        CASE WHEN regexp_matches(token, '^[0-9]+[.e]') AND try_cast(token AS DOUBLE) > 0
                  AND (try_cast(token AS DOUBLE) < 1e-3 OR try_cast(token AS DOUBLE) >= 1e7)
            THEN regexp_replace(
                [spelling FOR spelling IN [printf('%.' || n || 'E', token::DOUBLE) FOR n IN range(1, 17)]
                    IF spelling::DOUBLE = token::DOUBLE][1],
                'E\+?(-?)0*', 'E\1')
            ELSE token END
        FOR token IN regexp_extract_all(item::VARCHAR, '"(?:[^"\\]|\\.)*"|[0-9][0-9.e-]*|[^"0-9]+')
    ], '') END AS value
    FROM last_members
),
outlines AS (
    SELECT line, parse_error, count(field) AS n_fields,
        coalesce(bool_or(json_type = 'null'), false) AS has_null,
        coalesce(bool_or(field = 'link'), false) AS has_link,
        max(json_type) FILTER (field = 'author') AS author_type,
        max(value) FILTER (field = 'author' AND json_type = 'string') AS author,
        max(value) FILTER (field = 'link' AND json_type = 'string') AS link,
        max(try_cast(value[:19] AS TIMESTAMP)) FILTER (
            field = 'posted' AND value[:4] != '0000'
            AND regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        ) AS posted
    FROM parsed LEFT JOIN members USING (line)
    GROUP BY line, parse_error
),
records AS (
    SELECT *,
        coalesce(parse_error, CASE WHEN author_type IS NULL THEN 'missing_field'
            WHEN author_type = 'null' THEN 'null_value' WHEN author IS NULL THEN 'wrong_type' END) AS count_error,
        coalesce(parse_error, CASE WHEN n_fields = 0 THEN 'empty_object'
            WHEN has_null THEN 'null_value' END) AS flatten_error
    FROM outlines
),
stored_records AS (SELECT * FROM stored_lines JOIN records USING (line)),
author_counts AS (SELECT author, count(*) AS n FROM stored_records WHERE author IS NOT NULL GROUP BY author),
edges AS (SELECT DISTINCT author, link FROM stored_records WHERE author IS NOT NULL AND link IS NOT NULL),
line_cells AS (
    SELECT line, if(field = 'link', 'link', 'info') AS route, 'data' AS family, field AS qualifier, value
    FROM members SEMI JOIN (SELECT line FROM records WHERE flatten_error IS NULL) USING (line)
),
flattened AS (SELECT route, row_key, family, qualifier, value FROM stored_lines JOIN line_cells USING (line))
