-- uses: changes
SELECT inventory_id, product_id, warehouse_id, quantity, updated_at
FROM changes
WHERE entity = 'inventory' AND is_latest AND op <> 'd'
