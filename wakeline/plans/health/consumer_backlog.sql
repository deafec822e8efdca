-- uses: messages
SELECT topic, msg_partition, committed_offset, max(msg_offset) AS latest_offset,
    count(*) FILTER (is_pending) AS pending,
    coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(msg_time) FILTER (is_pending) AS oldest_pending
FROM (
    SELECT *, coalesce(reached, 0) AS committed_offset, msg_offset >= committed_offset AS is_pending
    FROM messages
    LEFT JOIN (
        SELECT topic, msg_partition, max(end_offset) AS reached
        FROM batch_marks
        WHERE committed_at IS NOT NULL
        GROUP BY ALL
    ) USING (topic, msg_partition)
)
GROUP BY topic, msg_partition, committed_offset
