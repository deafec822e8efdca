-- The recorded batch of each message that has one.
-- uses: messages
SELECT entity, m.msg_partition, msg_offset,
    min(batch_id) AS batch_id, arg_min_null(committed_at, batch_id) AS committed_at
FROM messages m
JOIN batch_marks k ON k.topic = m.topic AND k.msg_partition = m.msg_partition
    AND end_offset > msg_offset
GROUP BY ALL
