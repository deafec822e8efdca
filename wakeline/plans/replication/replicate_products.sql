-- uses: changes
SELECT product_id, name, category, price, is_active, updated_at
FROM changes
WHERE entity = 'products' AND is_latest AND op <> 'd'
UNION ALL
SELECT product_id, name, category, price, is_active, updated_at
FROM replica_products
WHERE product_id NOT IN (SELECT id FROM changes WHERE entity = 'products')
