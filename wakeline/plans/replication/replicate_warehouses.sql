-- uses: changes
SELECT warehouse_id, name, location, is_active, updated_at
FROM changes
WHERE entity = 'warehouses' AND is_latest AND op <> 'd'
UNION ALL
SELECT warehouse_id, name, location, is_active, updated_at
FROM replica_warehouses
WHERE warehouse_id NOT IN (SELECT id FROM changes WHERE entity = 'warehouses')
