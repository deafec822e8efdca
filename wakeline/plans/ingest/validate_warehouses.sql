-- uses: verdicts
SELECT msg_partition, msg_offset, op, warehouse_id, error_type
FROM verdicts
WHERE entity = 'warehouses'
