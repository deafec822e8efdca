-- uses: changes
SELECT as_of, inventory_id, product_id, warehouse_id, quantity, updated_at
FROM (
    SELECT *, unnest(
        ['2025-03-10 12:00:00+00', '2025-03-17 12:00:00+00', '2025-03-24 12:00:00+00']
    )::TIMESTAMPTZ AS as_of
    FROM changes
    WHERE entity = 'inventory'
)
WHERE msg_time <= as_of
QUALIFY step = max(step) OVER (PARTITION BY as_of, id) AND op <> 'd'
