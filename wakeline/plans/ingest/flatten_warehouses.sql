-- uses: changes
SELECT msg_partition, msg_offset, msg_time, op,
    warehouse_id, name, location, is_active, updated_at
FROM changes
WHERE entity = 'warehouses'
