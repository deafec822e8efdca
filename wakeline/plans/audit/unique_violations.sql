-- uses: replicate_inventory
SELECT *, count(*) OVER (PARTITION BY product_id, warehouse_id) AS pair_rows
FROM replicate_inventory
QUALIFY pair_rows > 1
