-- uses: changes
SELECT tx_id,
    count(DISTINCT id) FILTER (entity = 'products') AS product_rows,
    count(DISTINCT id) FILTER (entity = 'warehouses') AS warehouse_rows,
    count(DISTINCT id) FILTER (entity = 'inventory') AS inventory_rows,
    count(*) AS changes, count(*) FILTER (op = 'd') AS deletes,
    count(DISTINCT (entity, msg_partition)) AS partition_count,
    min(msg_time) AS first_time, max(msg_time) AS last_time
FROM changes
WHERE op <> 'r' AND tx_id IS NOT NULL
GROUP BY tx_id
