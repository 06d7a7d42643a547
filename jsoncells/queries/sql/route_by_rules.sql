SELECT coalesce(field_routes.route, 'info') AS route, row_key, family, qualifier, value
FROM flattened LEFT JOIN field_routes USING (qualifier)
