SELECT qualifier, row_number() OVER (PARTITION BY qualifier ORDER BY n DESC, value)::INTEGER AS position,
       value, n, sum(n) OVER (PARTITION BY qualifier)::BIGINT AS n_cells
FROM (SELECT qualifier, value, count(*) AS n FROM flat_now WHERE family = 'data' GROUP BY ALL)
QUALIFY position <= 5
