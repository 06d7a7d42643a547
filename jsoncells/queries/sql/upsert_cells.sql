SELECT row_key, family, qualifier, coalesce(put.value, cell.value) AS value
FROM flat_now AS cell FULL JOIN winning_puts AS put USING (row_key, family, qualifier)
