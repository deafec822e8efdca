-- The repartitioned messages without their new positions, which are free within limits.
-- uses: envelopes
SELECT msg_partition, msg_offset, coalesce(id, keyed_id) AS inventory_id,
    topic, msg_key, raw_value, msg_time
FROM envelopes
WHERE entity = 'inventory'
