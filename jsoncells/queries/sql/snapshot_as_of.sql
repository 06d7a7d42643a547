SELECT lower(hex(row_key)) AS row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM json_cells
WHERE version <= 1706745600000000
GROUP BY ALL
