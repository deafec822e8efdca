-- uses: verdicts
WITH rules AS (
    SELECT entity, unnest(labels) AS label, generate_subscripts(labels, 1)::INTEGER AS rule_order
    FROM (
        SELECT entity, ['MALFORMED_PAYLOAD', 'INVALID_OPERATION'] || own || ['INVALID_UPDATED_AT']
            AS labels
        FROM (VALUES
            ('products', ['MISSING_PRODUCT_ID', 'INVALID_PRICE']),
            ('warehouses', ['MISSING_WAREHOUSE_ID']),
            ('inventory', ['MISSING_INVENTORY_ID', 'MISSING_PRODUCT_ID', 'MISSING_WAREHOUSE_ID',
                           'MISSING_QUANTITY', 'NEGATIVE_QUANTITY'])
        ) listed (entity, own)
    )
)
SELECT entity, label AS error_type, rule_order,
    count(msg_offset) AS messages,
    count(*) FILTER (broken[1] = label) AS labelled,
    count(*) FILTER (list_contains(broken, label)) AS violations
FROM rules LEFT JOIN verdicts USING (entity)
GROUP BY entity, label, rule_order
