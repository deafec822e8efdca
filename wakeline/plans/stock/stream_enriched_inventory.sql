-- uses: replicate_products, replicate_warehouses, replicate_inventory
SELECT inventory_id, i.product_id, i.warehouse_id, quantity,
    p.name AS product_name, category, price, w.name AS warehouse_name, location,
    p.product_id IS NOT NULL AS has_product, w.warehouse_id IS NOT NULL AS has_warehouse
FROM replicate_inventory i
LEFT JOIN replicate_products p ON p.product_id = i.product_id
LEFT JOIN replicate_warehouses w ON w.warehouse_id = i.warehouse_id
