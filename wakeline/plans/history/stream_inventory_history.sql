-- uses: changes
SELECT msg_partition, msg_offset, inventory_id, product_id, warehouse_id, quantity, valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    coalesce(lead(op) OVER timeline = 'd', false) AS ended_by_delete
FROM (
    SELECT *, min(msg_time) OVER (PARTITION BY id ORDER BY step DESC) AS valid_from
    FROM changes
    WHERE entity = 'inventory'
)
WINDOW timeline AS (PARTITION BY id ORDER BY step)
QUALIFY op <> 'd'
