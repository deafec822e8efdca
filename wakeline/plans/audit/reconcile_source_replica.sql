WITH pairs (entity, source_id, replica_id, source_updated_at, replica_updated_at, unequal) AS (
    SELECT 'products', s.product_id, r.product_id, s.updated_at, r.updated_at,
        concat_ws(',',
            if(s.name IS DISTINCT FROM r.name, 'name', NULL),
            if(s.category IS DISTINCT FROM r.category, 'category', NULL),
            if(s.price IS DISTINCT FROM r.price, 'price', NULL),
            if(s.is_active IS DISTINCT FROM r.is_active, 'is_active', NULL),
            if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL))
    FROM source_products s FULL JOIN replica_products r ON s.product_id = r.product_id
    UNION ALL
    SELECT 'warehouses', s.warehouse_id, r.warehouse_id, s.updated_at, r.updated_at,
        concat_ws(',',
            if(s.name IS DISTINCT FROM r.name, 'name', NULL),
            if(s.location IS DISTINCT FROM r.location, 'location', NULL),
            if(s.is_active IS DISTINCT FROM r.is_active, 'is_active', NULL),
            if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL))
    FROM source_warehouses s FULL JOIN replica_warehouses r ON s.warehouse_id = r.warehouse_id
    UNION ALL
    SELECT 'inventory', s.inventory_id, r.inventory_id, s.updated_at, r.updated_at,
        concat_ws(',',
            if(s.product_id IS DISTINCT FROM r.product_id, 'product_id', NULL),
            if(s.warehouse_id IS DISTINCT FROM r.warehouse_id, 'warehouse_id', NULL),
            if(s.quantity IS DISTINCT FROM r.quantity, 'quantity', NULL),
            if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL))
    FROM source_inventory s FULL JOIN replica_inventory r ON s.inventory_id = r.inventory_id
)
SELECT entity, coalesce(source_id, replica_id) AS id,
    CASE WHEN replica_id IS NULL THEN 'missing' WHEN source_id IS NULL THEN 'extra'
         ELSE 'different' END AS status,
    if(source_id = replica_id, unequal, NULL) AS differing_columns,
    source_updated_at, replica_updated_at
FROM pairs
WHERE source_id IS NULL OR replica_id IS NULL OR unequal <> ''
