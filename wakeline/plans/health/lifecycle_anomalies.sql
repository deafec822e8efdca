-- uses: changes
SELECT entity, msg_partition, msg_offset, id, op, previous_op,
    CASE WHEN step = 1 AND op = 'u' THEN 'update_unknown'
         WHEN step = 1 AND op = 'd' THEN 'delete_unknown'
         WHEN previous_op = 'd' AND op <> 'd' THEN 'revived'
         WHEN previous_op = 'd' AND op = 'd' THEN 'deleted_twice'
         WHEN previous_op <> 'd' AND op = 'c' THEN 'created_twice' END AS anomaly
FROM (SELECT *, lag(op) OVER (PARTITION BY entity, id ORDER BY step) AS previous_op FROM changes)
WHERE anomaly IS NOT NULL
