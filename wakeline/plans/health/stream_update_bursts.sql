-- uses: flatten_inventory
SELECT inventory_id, min(msg_time) AS first_time, max(msg_time) AS last_time,
    count(*) AS changes, count(*) FILTER (op = 'd') AS deletes,
    min(quantity) FILTER (op <> 'd') AS min_quantity,
    max(quantity) FILTER (op <> 'd') AS max_quantity
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY inventory_id ORDER BY msg_time) AS run
    FROM (
        SELECT *, msg_time - INTERVAL 30 MINUTES
            > lag(msg_time) OVER (PARTITION BY inventory_id ORDER BY msg_time) AS after_pause
        FROM flatten_inventory
    )
)
GROUP BY inventory_id, run
HAVING count(*) >= 2
