-- uses: flatten_products, replicate_products
SELECT *, (
    SELECT count(*)
    FROM flatten_products c
    WHERE c.product_id = p.product_id AND c.msg_time >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
) AS replayed_changes
FROM replicate_products p
