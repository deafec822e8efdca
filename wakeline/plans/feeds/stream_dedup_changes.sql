-- uses: changes
SELECT DISTINCT inventory_id, product_id, warehouse_id, quantity, updated_at, lsn, op
FROM changes
WHERE entity = 'inventory'
