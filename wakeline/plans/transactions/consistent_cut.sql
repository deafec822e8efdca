-- uses: changes
SELECT entity, id, msg_partition, msg_offset, updated_at, cut_ms
FROM (
    SELECT *, (
        SELECT min(reached)
        FROM (SELECT max(commit_ms) AS reached FROM changes GROUP BY entity, msg_partition)
    ) AS cut_ms
    FROM changes
)
WHERE commit_ms < cut_ms
QUALIFY step = max(step) OVER (PARTITION BY entity, id) AND op <> 'd'
