-- uses: verdicts
SELECT entity, msg_partition, msg_offset, id, quarantine_type AS error_type
FROM verdicts
WHERE quarantine_type IS NOT NULL
