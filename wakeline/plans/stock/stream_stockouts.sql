-- uses: changes
WITH states AS (
    SELECT *, op <> 'd' AND quantity = 0 AS is_empty FROM changes WHERE entity = 'inventory'
), starts AS (
    FROM states QUALIFY is_empty AND NOT lag(is_empty, 1, false) OVER (PARTITION BY id ORDER BY step)
)
SELECT s.msg_partition, s.msg_offset, s.inventory_id, s.product_id, s.warehouse_id,
    s.msg_time AS started_at, e.msg_time AS ended_at,
    CASE WHEN e.op IS NULL THEN 'open' WHEN e.op = 'd' THEN 'deleted' ELSE 'restocked' END
        AS outcome
FROM starts s ASOF LEFT JOIN (FROM states WHERE NOT is_empty) e ON s.id = e.id AND s.step < e.step
