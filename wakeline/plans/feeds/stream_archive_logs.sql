-- uses: messages
SELECT entity, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date, msg_partition,
    count(*) AS messages, count(*) - count(msg_value) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM messages
GROUP BY ALL
