-- uses: changes
SELECT msg_partition, msg_offset, msg_time, op,
    product_id, name, category, price, is_active, updated_at
FROM changes
WHERE entity = 'products'
