-- The before and after images that are JSON objects, with the fields of all three tables.
-- uses: messages
SELECT entity, msg_partition, msg_offset, side, {
    product_id: TRY_CAST(regexp_extract(image -> 'product_id', '^-?\d+$') AS BIGINT),
    warehouse_id: TRY_CAST(regexp_extract(image -> 'warehouse_id', '^-?\d+$') AS BIGINT),
    inventory_id: TRY_CAST(regexp_extract(image -> 'inventory_id', '^-?\d+$') AS BIGINT),
    quantity: TRY_CAST(regexp_extract(image -> 'quantity', '^-?\d+$') AS INTEGER),
    name: image ->> 'name',
    category: image ->> 'category',
    location: image ->> 'location',
    barcode: image ->> 'barcode',
    is_active: CASE (image -> 'is_active')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END,
    price_raw: price_raw,
    price: TRY_CAST(trim(price_raw) AS DECIMAL(10, 2)),
    updated_at_raw: time_raw,
    updated_at: CASE
        WHEN regexp_full_match(trim(time_raw), '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
            THEN TRY_CAST(trim(time_raw) AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(trim(time_raw), '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(trim(time_raw) AS TIMESTAMPTZ)
    END
} AS fields
FROM (
    SELECT *, image ->> 'price' AS price_raw, image ->> 'updated_at' AS time_raw
    FROM (
        SELECT *, 'before' AS side, json_extract(doc, '$.before') AS image FROM messages
        UNION ALL SELECT *, 'after', json_extract(doc, '$.after') FROM messages
    )
    WHERE json_type(image) = 'OBJECT'
)
