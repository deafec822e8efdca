-- Each change books its own quantity in and the previous change's out.
-- uses: changes
WITH pairs AS (
    SELECT c.*,
        p.product_id AS old_product, p.warehouse_id AS old_warehouse, p.quantity AS old_quantity,
        p.product_id <> c.product_id OR p.warehouse_id <> c.warehouse_id AS moved
    FROM changes c
    LEFT JOIN changes p
        ON p.entity = c.entity AND p.id = c.id AND p.step = c.step - 1 AND p.op <> 'd'
    WHERE c.entity = 'inventory'
), bookings AS (
    FROM pairs WHERE op <> 'd'
    UNION ALL
    SELECT * REPLACE (
        old_product AS product_id, old_warehouse AS warehouse_id, -old_quantity AS quantity)
    FROM pairs
    WHERE old_quantity IS NOT NULL
)
SELECT msg_partition, msg_offset, product_id, warehouse_id, inventory_id, msg_time,
    sum(quantity)::BIGINT AS delta,
    CASE WHEN op = 'd' THEN 'removal' WHEN op = 'r' THEN 'snapshot' WHEN moved THEN 'transfer'
         WHEN sum(quantity) > 0 THEN 'receipt' ELSE 'issue' END AS kind
FROM bookings
GROUP BY msg_partition, msg_offset, product_id, warehouse_id, inventory_id, msg_time, op, moved
HAVING delta <> 0
