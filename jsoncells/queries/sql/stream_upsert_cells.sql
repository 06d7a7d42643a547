SELECT row_key, family, qualifier, value, put_at, put_id FROM winning_puts
