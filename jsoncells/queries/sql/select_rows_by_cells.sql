SELECT row_key, family, qualifier, value
FROM flat_now
WHERE row_key IN (
    SELECT row_key FROM flat_now
    WHERE family = 'data'
    GROUP BY row_key
    HAVING bool_or(qualifier = 'shared' AND value = 'true')
       AND bool_or(qualifier = 'link')
       AND NOT bool_or(qualifier = 'note')
)
