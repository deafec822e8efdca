-- uses: changes
SELECT entity, id, count(DISTINCT msg_partition) AS partition_count, count(*) AS changes,
    arg_max(msg_partition, step) AS winner_partition, arg_max(msg_offset, step) AS winner_offset,
    max(msg_time) > arg_max(msg_time, step) AS newer_change_loses
FROM changes
GROUP BY entity, id
HAVING partition_count > 1
