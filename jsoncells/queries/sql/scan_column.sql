SELECT row_key, line AS value, version FROM stored_lines
