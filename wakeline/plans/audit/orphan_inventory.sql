-- uses: replicate_products, replicate_warehouses, replicate_inventory
SELECT *
FROM (
    SELECT inventory_id, product_id, warehouse_id, quantity,
        product_id NOT IN (SELECT product_id FROM replicate_products) AS missing_product,
        warehouse_id NOT IN (SELECT warehouse_id FROM replicate_warehouses) AS missing_warehouse
    FROM replicate_inventory
)
WHERE missing_product OR missing_warehouse
