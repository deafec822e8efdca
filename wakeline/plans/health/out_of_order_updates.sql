-- uses: changes
SELECT msg_partition, msg_offset, inventory_id, updated_at,
    max(updated_at) OVER (PARTITION BY id ORDER BY step) AS newest_before, is_latest AS is_final
FROM changes
WHERE entity = 'inventory' AND op <> 'd'
QUALIFY updated_at < newest_before
