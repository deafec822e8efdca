-- uses: changes
SELECT inventory_id, msg_partition, msg_offset, topic, msg_key, raw_value, msg_time
FROM changes
WHERE entity = 'inventory' AND is_latest
    AND (op <> 'd' OR msg_time >= (SELECT max(msg_time) FROM inventory_log) - INTERVAL 168 HOURS)
