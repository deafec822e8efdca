-- uses: envelopes
SELECT *
FROM (
    SELECT 'products' AS entity, product_id AS id, updated_at FROM replica_products
    UNION ALL SELECT 'warehouses', warehouse_id, updated_at FROM replica_warehouses
    UNION ALL SELECT 'inventory', inventory_id, updated_at FROM replica_inventory
)
ANTI JOIN (SELECT entity, unnest([id, keyed_id]) AS id FROM envelopes) USING (entity, id)
