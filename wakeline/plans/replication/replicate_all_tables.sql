-- uses: replicate_products, replicate_warehouses, replicate_inventory
SELECT entity, id, inventory_id, product_id, warehouse_id,
    name, category, location, price, is_active, quantity, updated_at
FROM (
    SELECT 'products' AS entity, product_id AS id, * FROM replicate_products
    UNION ALL BY NAME SELECT 'warehouses' AS entity, warehouse_id AS id, * FROM replicate_warehouses
    UNION ALL BY NAME SELECT 'inventory' AS entity, inventory_id AS id, * FROM replicate_inventory
)
