-- uses: replicate_products, replicate_warehouses, replicate_inventory
SELECT grain, warehouse_id, category, name AS warehouse_name,
    stock_rows, units, unpriced_rows, stock_value
FROM (
    SELECT CASE grouping(warehouse_id, category)
               WHEN 0 THEN 'category' WHEN 1 THEN 'warehouse' ELSE 'total' END AS grain,
        warehouse_id, category, count(*) AS stock_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
        count(*) - count(price) AS unpriced_rows,
        coalesce(sum(quantity * price::DECIMAL(28, 2)), 0)::DECIMAL(38, 2) AS stock_value
    FROM (
        SELECT warehouse_id, coalesce(category, '(none)') AS category, quantity, price
        FROM replicate_inventory LEFT JOIN replicate_products USING (product_id)
    )
    GROUP BY ROLLUP (warehouse_id, category)
)
LEFT JOIN replicate_warehouses USING (warehouse_id)
