-- uses: changes
SELECT inventory_id, product_id, warehouse_id, quantity, updated_at
FROM changes
WHERE entity = 'inventory' AND is_latest AND op <> 'd'
UNION ALL
SELECT inventory_id, product_id, warehouse_id, quantity, updated_at
FROM replica_inventory
WHERE inventory_id NOT IN (SELECT id FROM changes WHERE entity = 'inventory')
