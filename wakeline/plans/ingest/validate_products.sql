-- uses: verdicts
SELECT msg_partition, msg_offset, op, product_id, error_type
FROM verdicts
WHERE entity = 'products'
