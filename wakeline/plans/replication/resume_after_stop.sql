-- uses: flatten_inventory, replicate_inventory
WITH early AS (
    FROM flatten_inventory
    WHERE msg_time < TIMESTAMPTZ '2025-03-17 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY msg_offset DESC, msg_partition DESC) = 1
)
SELECT 'stopped' AS phase, inventory_id, product_id, warehouse_id, quantity, updated_at
FROM early
WHERE op <> 'd'
UNION ALL SELECT 'stopped', * FROM replica_inventory ANTI JOIN early USING (inventory_id)
UNION ALL SELECT 'resumed', * FROM replicate_inventory
