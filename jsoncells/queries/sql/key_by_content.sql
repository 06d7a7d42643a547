SELECT md5(line) AS row_key, 'data' AS family, 'json' AS qualifier, line AS value FROM feed_lines
