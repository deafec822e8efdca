-- uses: changes
SELECT c.msg_partition, c.msg_offset, c.product_id, p.msg_offset AS previous_offset,
    concat_ws(',',
        if(c.b.name IS DISTINCT FROM p.name, 'name', NULL),
        if(c.b.category IS DISTINCT FROM p.category, 'category', NULL),
        if(c.b.price IS DISTINCT FROM p.price, 'price', NULL),
        if(c.b.is_active IS DISTINCT FROM p.is_active, 'is_active', NULL),
        if(c.b.updated_at IS DISTINCT FROM p.updated_at, 'updated_at', NULL)
    ) AS differing_columns
FROM changes c JOIN changes p ON p.entity = c.entity AND p.id = c.id AND p.step = c.step - 1
WHERE c.entity = 'products' AND c.op IN ('u', 'd') AND p.op <> 'd'
    AND c.b.updated_at IS NOT NULL AND differing_columns <> ''
