-- uses: verdicts
SELECT msg_partition, msg_offset, op, inventory_id, product_id, warehouse_id, error_type
FROM verdicts
WHERE entity = 'inventory'
