SELECT row_key, family, qualifier, value FROM flattened
