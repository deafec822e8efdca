-- uses: route_latest_changes
SELECT n.inventory_id,
    CASE WHEN route = 'delete' THEN if(o.inventory_id IS NULL, 'skip', 'delete')
         WHEN o.inventory_id IS NULL THEN 'insert'
         WHEN o.product_id = n.product_id AND o.warehouse_id = n.warehouse_id
              AND o.quantity = n.quantity AND o.updated_at = n.updated_at THEN 'unchanged'
         ELSE 'update' END AS action,
    o.quantity AS old_quantity, n.quantity AS new_quantity,
    o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM route_latest_changes n LEFT JOIN replica_inventory o ON o.inventory_id = n.inventory_id
