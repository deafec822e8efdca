-- The repair messages without their payload, whose layout is free.
-- uses: reconcile_source_replica
SELECT CASE status WHEN 'missing' THEN 'c' WHEN 'extra' THEN 'd' ELSE 'u' END AS op,
    id AS product_id, name, category, price, is_active, updated_at
FROM reconcile_source_replica LEFT JOIN source_products ON id = product_id
WHERE entity = 'products'
