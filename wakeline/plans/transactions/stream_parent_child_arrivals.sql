-- uses: flatten_products, flatten_inventory
SELECT p.msg_partition, p.msg_offset, p.product_id, p.msg_time AS parent_time,
    c.msg_partition AS child_partition, c.msg_offset AS child_offset, c.inventory_id,
    c.msg_time AS child_time, c.msg_time < p.msg_time AS child_first
FROM flatten_products p
LEFT JOIN flatten_inventory c ON c.op = 'c' AND c.product_id = p.product_id
    AND c.msg_time BETWEEN p.msg_time - INTERVAL 24 HOURS AND p.msg_time + INTERVAL 24 HOURS
WHERE p.op = 'c'
