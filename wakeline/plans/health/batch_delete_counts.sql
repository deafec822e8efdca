-- uses: verdicts, placements
SELECT topic, batch_id, count(msg_offset) AS messages, count(*) FILTER (is_change) AS changes,
    count(*) FILTER (decides AND op <> 'd') AS upserts,
    count(*) FILTER (decides AND op = 'd') AS deletes
FROM (SELECT DISTINCT topic, batch_id FROM batch_marks)
LEFT JOIN (
    SELECT topic, batch_id, msg_offset, op, is_change,
        is_change AND row_number() OVER (
            PARTITION BY topic, batch_id, entity, id, is_change
            ORDER BY msg_offset DESC, msg_partition DESC) = 1 AS decides
    FROM verdicts JOIN placements USING (entity, msg_partition, msg_offset)
) USING (topic, batch_id)
GROUP BY topic, batch_id
