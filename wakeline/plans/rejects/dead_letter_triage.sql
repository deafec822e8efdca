-- uses: letters
SELECT source_topic, coalesce(error_type, 'UNKNOWN') AS error_type,
    (msg_time AT TIME ZONE 'UTC')::DATE AS letter_date,
    count(*) AS letters, sum(deliveries)::BIGINT AS deliveries,
    count(*) - count(raw_payload) AS without_payload,
    min(source_offset) AS first_offset, max(source_offset) AS last_offset
FROM letters
GROUP BY ALL
