-- uses: changes
WITH newest AS (
    SELECT *, max(msg_offset) OVER (PARTITION BY id) AS passed
    FROM changes
    WHERE entity = 'inventory'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, step DESC) = 1
        AND lsn > max(lsn) FILTER (is_latest) OVER (PARTITION BY id)
), ends AS (
    SELECT msg_partition, max(msg_offset) AS last_offset FROM inventory_log GROUP BY ALL
)
SELECT inventory_id, op, lsn, msg_partition, msg_offset AS old_offset,
    greatest(last_offset, max(passed) OVER (PARTITION BY msg_partition))
        + row_number() OVER (PARTITION BY msg_partition ORDER BY id) AS new_offset,
    '{"inventory_id":' || id || '}' AS msg_key, raw_value
FROM newest JOIN ends USING (msg_partition)
