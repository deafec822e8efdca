-- The snapshot messages without their payload, whose layout is free.
SELECT 'inventory.public.' || entity AS topic, id,
    '{"' || key_name || '":' || id || '}' AS msg_key, 'r' AS op, price::VARCHAR AS price_raw,
    strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS updated_at_raw
FROM (
    SELECT 'products' AS entity, 'product_id' AS key_name, product_id AS id, price, updated_at
    FROM source_products
    UNION ALL
    SELECT 'warehouses', 'warehouse_id', warehouse_id, NULL, updated_at FROM source_warehouses
    UNION ALL
    SELECT 'inventory', 'inventory_id', inventory_id, NULL, updated_at FROM source_inventory
)
