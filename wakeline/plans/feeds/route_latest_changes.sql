-- uses: changes
SELECT inventory_id,
    if(op = 'd', NULL, product_id) AS product_id, if(op = 'd', NULL, warehouse_id) AS warehouse_id,
    if(op = 'd', NULL, quantity) AS quantity, if(op = 'd', NULL, updated_at) AS updated_at,
    if(op = 'd', 'delete', 'upsert') AS route, msg_partition, msg_offset, step - 1 AS superseded
FROM changes
WHERE entity = 'inventory' AND is_latest
