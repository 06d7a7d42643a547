SELECT row_key,
       CASE WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN try_cast(value AS BIGINT) END AS score,
       CASE WHEN score BETWEEN 0 AND 100 THEN least(score // 10, 9)::INTEGER END AS range_id,
       range_id::BIGINT * 10 AS range_lo,
       range_lo + 10 AS range_hi
FROM flat_now
WHERE family = 'data' AND qualifier = 'score'
