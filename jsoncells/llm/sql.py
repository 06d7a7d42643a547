"""Brute-force DuckDB SQL reference implementations of selected queries, used to cross-check results in tests."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS gram
    FROM split
), recurring AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS word FROM recurring)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '[.!?"”»。！？][ \t\r]*$'))) AS n_finished,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]'))) AS n_bullets
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (2 * n_repeat_words > n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
        + 16 * (2 * n_dup_lines > n_lines)::INT
        + 32 * (10 * n_letterless > 3 * n_words)::INT
        + 64 * (2 * n_capitals > word_chars)::INT
        + 128 * (10 * n_dup_lines > 3 * n_lines)::INT
        + 256 * (100 * n_finished < 12 * n_lines)::INT
        + 512 * (10 * n_bullets > 9 * n_lines)::INT AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed % 4 > 0 AS base_failed, failed % 128 = 0 AS kept, failed
FROM judged
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own, lead(word, 4) OVER own
    ) AS shingle
    FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sets AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM sets JOIN shingles USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, any_value(size) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""
