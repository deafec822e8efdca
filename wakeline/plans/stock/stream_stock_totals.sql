-- uses: replicate_inventory
SELECT product_id, count(*) AS stock_rows, sum(quantity)::BIGINT AS units,
    count(*) FILTER (quantity = 0) AS empty_rows
FROM replicate_inventory
GROUP BY product_id
