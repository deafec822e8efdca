-- uses: changes
WITH gone AS (SELECT entity, id, msg_time FROM changes WHERE is_latest AND op = 'd')
SELECT i.*, 'd' AS op,
    CASE WHEN w.id IS NULL THEN 'product' WHEN p.id IS NULL THEN 'warehouse' ELSE 'both' END
        AS cause,
    least(p.msg_time, w.msg_time) AS deleted_at
FROM replica_inventory i
LEFT JOIN gone p ON p.entity = 'products' AND p.id = i.product_id
LEFT JOIN gone w ON w.entity = 'warehouses' AND w.id = i.warehouse_id
WHERE p.id IS NOT NULL OR w.id IS NOT NULL
