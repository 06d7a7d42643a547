SELECT row_key, author AS key, count_error AS error FROM stored_records
