-- uses: changes
SELECT msg_partition, msg_offset, if(visible, if(was_visible, 'u', 'c'), 'd') AS op, product_id,
    if(visible, name, NULL) AS name, if(visible, category, NULL) AS category,
    if(visible, price, NULL) AS price, if(visible, updated_at, NULL) AS updated_at
FROM (
    SELECT *, lag(visible, 1, false) OVER (PARTITION BY id ORDER BY step) AS was_visible
    FROM (SELECT *, op <> 'd' AND is_active IS TRUE AS visible FROM changes)
    WHERE entity = 'products'
)
WHERE visible OR was_visible
