SELECT route, row_key, family, qualifier, value, has_link AS row_valid
FROM flattened JOIN stored_records USING (row_key)
WHERE NOT (has_link AND n_fields = 1)
