-- uses: envelopes
SELECT msg_partition, msg_offset, topic, msg_time, raw_value, op,
    b IS NOT NULL AS has_before, a IS NOT NULL AS has_after,
    b.product_id AS before_product_id, b.name AS before_name, b.category AS before_category,
    b.price_raw AS before_price, b.is_active AS before_is_active,
    b.updated_at_raw AS before_updated_at,
    a.product_id AS after_product_id, a.name AS after_name, a.category AS after_category,
    a.price_raw AS after_price, a.is_active AS after_is_active,
    a.updated_at_raw AS after_updated_at
FROM envelopes
WHERE entity = 'products'
