-- uses: changes
WITH deciding AS (
    FROM changes
    WHERE entity = 'inventory'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, step DESC) = 1
)
SELECT inventory_id, product_id, warehouse_id, quantity, updated_at, lsn
FROM deciding
WHERE op <> 'd'
UNION ALL SELECT *, NULL FROM replica_inventory ANTI JOIN deciding USING (inventory_id)
