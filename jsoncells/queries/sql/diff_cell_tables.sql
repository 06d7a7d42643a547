SELECT row_key, family, qualifier,
       CASE WHEN routed.value IS NULL THEN 'flat_only'
            WHEN flat_now.value IS NULL THEN 'routed_only' ELSE 'changed' END AS difference,
       flat_now.value AS flat_value, routed.value AS routed_value
FROM flat_now
FULL JOIN (
    SELECT * FROM info_now WHERE qualifier != 'link' UNION ALL SELECT * FROM link_now WHERE qualifier = 'link'
) AS routed USING (row_key, family, qualifier)
WHERE flat_now.value IS DISTINCT FROM routed.value
