-- uses: changes, replicate_products
SELECT *
FROM replicate_products
LEFT JOIN (
    SELECT product_id, a.barcode
    FROM changes
    WHERE entity = 'products' AND is_latest AND msg_time >= TIMESTAMPTZ '2025-03-24 00:00:00+00'
) USING (product_id)
