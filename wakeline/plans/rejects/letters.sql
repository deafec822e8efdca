-- The archived dead letters, each represented by its earliest record.
WITH records AS (
    SELECT *,
        TRY_CAST(regexp_extract(doc -> 'partition', '^-?\d+$') AS BIGINT) AS source_partition,
        TRY_CAST(regexp_extract(doc -> 'offset', '^-?\d+$') AS BIGINT) AS source_offset,
        source_partition IS NOT NULL AND source_offset IS NOT NULL
            AND json_type(doc, '$.source_topic') IS NOT DISTINCT FROM 'VARCHAR' AS readable
    FROM (
        SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value)::JSON END AS doc
        FROM (SELECT DISTINCT * FROM dead_letter_log)
    )
)
SELECT doc ->> 'source_topic' AS source_topic, source_partition, source_offset,
    doc ->> 'error_type' AS error_type, doc ->> 'raw_payload' AS raw_payload, msg_time,
    count(*) OVER letter AS deliveries
FROM records
WHERE readable
WINDOW letter AS (PARTITION BY doc ->> 'source_topic', source_partition, source_offset)
QUALIFY row_number() OVER (letter ORDER BY msg_time, topic, msg_partition, msg_offset) = 1
UNION ALL
SELECT 'UNREADABLE', NULL, NULL, 'UNREADABLE', NULL, msg_time, 1 FROM records WHERE NOT readable
