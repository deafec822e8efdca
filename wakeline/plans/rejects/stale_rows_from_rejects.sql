-- uses: verdicts
WITH numbered AS (
    SELECT coalesce(id, keyed_id) AS row_id, msg_offset, msg_time, is_change,
        coalesce(error_type, quarantine_type) AS label,
        row_number() OVER (ORDER BY msg_offset, msg_partition) AS step
    FROM verdicts
    WHERE entity = 'inventory' AND coalesce(id, keyed_id) IS NOT NULL
), applied AS (
    SELECT row_id, max(step) AS applied_step, max(msg_offset) AS applied_offset
    FROM numbered
    WHERE is_change
    GROUP BY row_id
)
SELECT row_id AS inventory_id, applied_offset, count(*) AS refused, min(msg_time) AS stale_since,
    arg_max(label, step) AS error_type
FROM numbered LEFT JOIN applied USING (row_id)
WHERE step > coalesce(applied_step, 0)
GROUP BY ALL
