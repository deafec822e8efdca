-- uses: messages
SELECT entity, field_name,
    CASE kind WHEN 'VARCHAR' THEN 'string'
              WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
              ELSE lower(kind) END AS json_type,
    field_name IN (key_name, 'updated_at') OR CASE entity
        WHEN 'products' THEN field_name IN ('name', 'category', 'price', 'is_active')
        WHEN 'warehouses' THEN field_name IN ('name', 'location', 'is_active')
        ELSE field_name IN ('product_id', 'warehouse_id', 'quantity')
    END AS declared,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (
    SELECT entity, key_name, msg_time,
        unnest(json_keys(doc, '$.after')) AS field_name, unnest(json_type(doc, '$.after.*')) AS kind
    FROM messages
    WHERE json_type(doc, '$.after') = 'OBJECT'
)
GROUP BY ALL
