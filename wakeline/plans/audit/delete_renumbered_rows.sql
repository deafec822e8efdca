-- uses: changes
SELECT *
FROM (
    SELECT b.inventory_id, id AS renumbered_to, msg_partition, msg_offset, msg_time
    FROM changes
    WHERE entity = 'inventory' AND op = 'u' AND b.inventory_id <> a.inventory_id
    UNION ALL
    SELECT id, NULL, msg_partition, msg_offset, msg_time FROM changes WHERE entity = 'inventory'
)
QUALIFY renumbered_to IS NOT NULL
    AND row_number() OVER (PARTITION BY inventory_id ORDER BY msg_offset DESC, msg_partition DESC) = 1
