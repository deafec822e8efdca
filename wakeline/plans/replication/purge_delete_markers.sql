-- uses: changes
SELECT inventory_id, msg_offset, msg_partition,
    max(msg_offset) OVER (PARTITION BY msg_partition) - msg_offset >= 500 AS purged
FROM changes
WHERE entity = 'inventory' AND is_latest
QUALIFY op = 'd'
