-- The checksum comparison without the digests, whose form is free.
-- uses: reconcile_source_replica
SELECT entity, id >> 4 AS id_range,
    count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS replica_rows,
    count(status) = 0 AS in_sync
FROM (
    SELECT 'products' AS entity, product_id AS id, true AS in_source FROM source_products
    UNION ALL SELECT 'products', product_id, false FROM replica_products
    UNION ALL SELECT 'warehouses', warehouse_id, true FROM source_warehouses
    UNION ALL SELECT 'warehouses', warehouse_id, false FROM replica_warehouses
    UNION ALL SELECT 'inventory', inventory_id, true FROM source_inventory
    UNION ALL SELECT 'inventory', inventory_id, false FROM replica_inventory
)
LEFT JOIN reconcile_source_replica USING (entity, id)
GROUP BY ALL
