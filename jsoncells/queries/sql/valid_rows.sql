SELECT row_key, line AS value FROM stored_records WHERE flatten_error IS NULL
