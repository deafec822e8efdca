-- What the audit must find after a correct run.
-- uses: changes
SELECT v.entity, v.msg_partition, count(*) AS messages,
    count(*) FILTER (c.is_latest AND v.op <> 'd') AS stored,
    count(*) FILTER (c.is_latest AND v.op = 'd') AS deleted,
    count(*) FILTER (NOT c.is_latest) AS superseded,
    count(v.error_type) AS dead_lettered,
    count(*) FILTER (v.error_type IS NULL AND NOT v.is_change AND v.op IS NOT NULL) AS set_aside,
    count(*) FILTER (v.error_type IS NULL AND v.op IS NULL) AS without_op,
    0::BIGINT AS unaccounted
FROM verdicts v LEFT JOIN changes c USING (entity, msg_partition, msg_offset)
GROUP BY ALL
