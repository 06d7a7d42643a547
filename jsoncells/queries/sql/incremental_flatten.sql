SELECT row_key, qualifier,
       CASE WHEN earlier.value IS NULL THEN 'insert'
            WHEN flattened.value IS NULL THEN 'delete' ELSE 'update' END AS change,
       earlier.value AS old_value, flattened.value AS new_value
FROM (SELECT * FROM january_lines JOIN line_cells USING (line)) AS earlier
FULL JOIN flattened USING (row_key, qualifier)
WHERE earlier.value IS DISTINCT FROM flattened.value
