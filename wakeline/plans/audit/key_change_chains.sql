-- Walks backwards from the ids where paths end, so it never enters a cycle.
-- uses: changes
WITH RECURSIVE links AS (
    SELECT b.inventory_id AS old_id, a.inventory_id AS next_id
    FROM changes
    WHERE entity = 'inventory' AND op = 'u' AND b.inventory_id <> a.inventory_id
    QUALIFY row_number() OVER (
        PARTITION BY b.inventory_id ORDER BY msg_offset DESC, msg_partition DESC) = 1
), ending AS (
    SELECT old_id, next_id AS final_id, 1::BIGINT AS hops
    FROM links
    WHERE next_id NOT IN (SELECT old_id FROM links)
    UNION ALL
    SELECT links.old_id, final_id, hops + 1 FROM links JOIN ending ON links.next_id = ending.old_id
)
SELECT old_id, next_id, final_id, hops, final_id IS NULL AS in_cycle
FROM links LEFT JOIN ending USING (old_id)
