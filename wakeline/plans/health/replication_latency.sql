-- uses: changes, placements
SELECT entity, msg_date, applied, unapplied,
    sorted[(50 * applied + 99) // 100] AS p50_ms, sorted[(95 * applied + 99) // 100] AS p95_ms,
    sorted[(99 * applied + 99) // 100] AS p99_ms, sorted[applied] AS max_ms
FROM (
    SELECT entity, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date,
        count(committed_at) AS applied, count(*) - count(committed_at) AS unapplied,
        list_sort(list(epoch_us(committed_at) // 1000 - commit_ms), 'ASC', 'NULLS LAST') AS sorted
    FROM changes LEFT JOIN placements USING (entity, msg_partition, msg_offset)
    WHERE op <> 'r' AND commit_ms IS NOT NULL
    GROUP BY ALL
)
