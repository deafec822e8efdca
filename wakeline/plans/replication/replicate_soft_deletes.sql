-- uses: changes
SELECT c.inventory_id, u.product_id, u.warehouse_id, u.quantity, u.updated_at,
    c.op = 'd' AS is_deleted, if(c.op = 'd', c.msg_time, NULL) AS deleted_at,
    c.msg_partition, c.msg_offset
FROM changes c
LEFT JOIN (
    FROM changes WHERE op <> 'd' QUALIFY step = max(step) OVER (PARTITION BY entity, id)
) u USING (entity, id)
WHERE entity = 'inventory' AND c.is_latest
