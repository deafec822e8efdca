-- uses: stock_movements, flatten_products
SELECT *, (units * price::DECIMAL(28, 2))::DECIMAL(38, 2) AS amount
FROM (
    SELECT m.msg_partition, m.msg_offset, m.product_id, warehouse_id, m.msg_time, -delta AS units,
        coalesce(p.op <> 'd', false) AS product_known, if(p.op <> 'd', p.price, NULL) AS price
    FROM stock_movements m
    LEFT JOIN flatten_products p ON p.product_id = m.product_id AND p.msg_time <= m.msg_time
    WHERE kind = 'issue'
    QUALIFY row_number() OVER (
        PARTITION BY m.msg_partition, m.msg_offset
        ORDER BY p.msg_offset DESC, p.msg_partition DESC) = 1
)
