-- Each message of the three logs once. doc is its payload if that is a complete JSON object.
SELECT *, CASE WHEN json_valid(raw_value) THEN
              CASE WHEN json_type(raw_value) = 'OBJECT' THEN raw_value::JSON END END AS doc
FROM (
    SELECT *, decode(msg_value) AS raw_value
    FROM (
        SELECT 'products' AS entity, 'product_id' AS key_name, * FROM product_log
        UNION SELECT 'warehouses', 'warehouse_id', * FROM warehouse_log
        UNION SELECT 'inventory', 'inventory_id', * FROM inventory_log
    )
)
