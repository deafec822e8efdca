-- Each message with its op, its images b (before) and a (after), its ids and its source fields.
-- uses: messages, images
SELECT *, CASE entity WHEN 'products' THEN product_id WHEN 'warehouses' THEN warehouse_id
                      ELSE inventory_id END AS id
FROM (
    SELECT m.*, doc ->> 'op' AS op, earlier.fields AS b, later.fields AS a,
        coalesce(later.fields.product_id, earlier.fields.product_id) AS product_id,
        coalesce(later.fields.warehouse_id, earlier.fields.warehouse_id) AS warehouse_id,
        coalesce(later.fields.inventory_id, earlier.fields.inventory_id) AS inventory_id,
        TRY_CAST(regexp_extract(doc -> '$.source.lsn', '^-?\d+$') AS BIGINT) AS lsn,
        TRY_CAST(regexp_extract(doc -> '$.source.txId', '^-?\d+$') AS BIGINT) AS tx_id,
        TRY_CAST(regexp_extract(doc -> '$.source.ts_ms', '^-?\d+$') AS BIGINT) AS commit_ms,
        CASE WHEN json_valid(msg_key) THEN
            TRY_CAST(regexp_extract(json_extract(msg_key, '$.' || key_name), '^-?\d+$') AS BIGINT)
        END AS keyed_id
    FROM messages m
    LEFT JOIN (FROM images WHERE side = 'before') earlier USING (entity, msg_partition, msg_offset)
    LEFT JOIN (FROM images WHERE side = 'after') later USING (entity, msg_partition, msg_offset)
)
