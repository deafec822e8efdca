-- uses: changes
WITH marked AS (
    SELECT *, min(msg_time) OVER (PARTITION BY id ORDER BY step DESC) AS valid_from,
        op <> 'd' AND (
            lag(op, 1, 'd') OVER timeline = 'd'
            OR (name, category, price, is_active)
                IS DISTINCT FROM lag((name, category, price, is_active)) OVER timeline
        ) AS opens
    FROM changes
    WHERE entity = 'products'
    WINDOW timeline AS (PARTITION BY id ORDER BY step)
)
SELECT product_id, count(*) FILTER (opens) OVER timeline AS version_no,
    name, category, price, is_active, valid_from, lead(valid_from) OVER timeline AS valid_to,
    lead(valid_from) OVER timeline IS NULL AS is_current
FROM marked
WHERE opens OR op = 'd'
WINDOW timeline AS (PARTITION BY id ORDER BY step)
QUALIFY opens
