-- The changes of all three logs. step numbers each key's changes in broker order.
-- uses: verdicts
SELECT * EXCLUDE (doc, msg_value, broken),
    a.name, a.category, a.location, a.price, a.is_active, a.quantity, a.updated_at,
    row_number() OVER timeline AS step,
    lead(op) OVER timeline IS NULL AS is_latest
FROM verdicts
WHERE is_change
WINDOW timeline AS (PARTITION BY entity, id ORDER BY msg_offset, msg_partition)
