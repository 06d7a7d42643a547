SELECT range_id::INTEGER AS range_id, count(DISTINCT row_key) AS n_rows, count(row_key) AS n_cells,
       coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes, min(row_key) AS first_key, max(row_key) AS last_key
FROM range(10) AS ranges(range_id)
LEFT JOIN json_now ON range_id = least(('0x' || rpad(row_key, 8, '0'))::BIGINT // 429496729, 9)
GROUP BY range_id
