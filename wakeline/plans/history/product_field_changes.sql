-- uses: changes
SELECT *
FROM (
    SELECT c.msg_partition, c.msg_offset,
        unnest(['name', 'category', 'price', 'is_active']) AS field_name, c.product_id, c.msg_time,
        unnest([p.name, p.category, p.price::VARCHAR, p.is_active::VARCHAR]) AS old_value,
        unnest([c.name, c.category, c.price::VARCHAR, c.is_active::VARCHAR]) AS new_value
    FROM changes c JOIN changes p ON p.entity = c.entity AND p.id = c.id AND p.step = c.step - 1
    WHERE c.entity = 'products' AND c.op <> 'd' AND p.op <> 'd'
)
WHERE old_value IS DISTINCT FROM new_value
