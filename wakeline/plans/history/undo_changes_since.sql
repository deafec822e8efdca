-- uses: replicate_inventory, inventory_as_of
WITH past AS (
    SELECT * EXCLUDE (as_of) FROM inventory_as_of WHERE as_of = TIMESTAMPTZ '2025-03-24 12:00:00Z'
    UNION ALL
    FROM replica_inventory
    WHERE inventory_id NOT IN (
        SELECT id
        FROM changes
        WHERE entity = 'inventory' AND msg_time <= TIMESTAMPTZ '2025-03-24 12:00:00Z'
    )
)
SELECT if(inventory_id IN (SELECT inventory_id FROM replicate_inventory), 'u', 'c') AS op, *
FROM (FROM past EXCEPT FROM replicate_inventory)
UNION ALL
SELECT 'd', inventory_id, NULL, NULL, NULL, NULL
FROM replicate_inventory ANTI JOIN past USING (inventory_id)
