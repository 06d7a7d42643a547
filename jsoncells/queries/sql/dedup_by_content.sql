SELECT md5(line) AS row_key, line AS value, count(*) AS n_lines FROM feed_lines GROUP BY line
