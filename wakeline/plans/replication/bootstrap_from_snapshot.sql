-- uses: backfill_inventory, flatten_inventory
SELECT *, 'log' AS origin FROM backfill_inventory
UNION ALL BY NAME
SELECT *, 'snapshot' AS origin
FROM source_inventory ANTI JOIN flatten_inventory USING (inventory_id)
WHERE quantity >= 0
