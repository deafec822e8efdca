-- uses: envelopes
SELECT msg_partition, msg_offset, product_id, a.price_raw, a.price, a.updated_at_raw, a.updated_at
FROM envelopes
WHERE entity = 'products'
