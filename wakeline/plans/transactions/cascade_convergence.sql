-- uses: changes, placements
WITH deletes AS (
    SELECT entity, msg_partition, msg_offset, id, tx_id, committed_at
    FROM changes LEFT JOIN placements USING (entity, msg_partition, msg_offset)
    WHERE op = 'd'
), children AS (
    SELECT tx_id, count(*) AS ids,
        if(count(applied_at) = count(*), max(applied_at), NULL) AS children_applied_at
    FROM (
        SELECT tx_id, id, min(committed_at) AS applied_at
        FROM deletes
        WHERE entity = 'inventory'
        GROUP BY ALL
    )
    GROUP BY tx_id
)
SELECT entity, msg_partition, msg_offset, id, coalesce(ids, 0) AS child_deletes,
    committed_at AS parent_applied_at, children_applied_at,
    if(children_applied_at < committed_at, 0,
       (epoch_us(children_applied_at) - epoch_us(committed_at)) // 1000) AS orphan_ms
FROM deletes LEFT JOIN children USING (tx_id)
WHERE entity <> 'inventory'
