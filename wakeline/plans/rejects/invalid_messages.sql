-- The invalid messages of all three logs, as their dead letters describe them.
-- uses: verdicts
SELECT entity, topic AS source_topic, msg_partition, msg_offset,
    date_trunc('millisecond', msg_time) AS msg_time, raw_value AS raw_payload, error_type,
    'Record failed validation' AS error_message
FROM verdicts
WHERE error_type IS NOT NULL
