-- uses: changes
SELECT msg_partition, msg_offset, msg_time, op,
    inventory_id, product_id, warehouse_id, quantity, updated_at
FROM changes
WHERE entity = 'inventory'
