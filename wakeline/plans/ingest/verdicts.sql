-- Each message with all validation rules that it breaks, in order, and its labels.
-- uses: envelopes
SELECT *, broken[1] AS error_type,
    CASE WHEN len(broken) > 0 THEN NULL
         WHEN op IS NULL THEN 'MISSING_OPERATION'
         WHEN op = 'd' THEN NULL
         WHEN a IS NULL THEN 'MISSING_AFTER_IMAGE'
         WHEN entity = 'inventory' AND a.updated_at IS NULL THEN 'MISSING_UPDATED_AT'
         WHEN entity = 'products' AND (length(a.name) > 200 OR length(a.category) > 100)
           OR entity = 'warehouses' AND (length(a.name) > 150 OR length(a.location) > 200)
             THEN 'VALUE_TOO_LONG'
    END AS quarantine_type,
    len(broken) = 0 AND coalesce(quarantine_type = 'MISSING_AFTER_IMAGE', true) AS is_change
FROM (
    SELECT *, list_filter([
        if(op IS NULL AND a IS NULL AND b IS NULL, 'MALFORMED_PAYLOAD', NULL),
        if(op NOT IN ('r', 'c', 'u', 'd'), 'INVALID_OPERATION', NULL),
        if(id IS NULL, 'MISSING_' || upper(key_name), NULL),
        if(writes_stock AND product_id IS NULL, 'MISSING_PRODUCT_ID', NULL),
        if(writes_stock AND warehouse_id IS NULL, 'MISSING_WAREHOUSE_ID', NULL),
        if(writes_stock AND a.quantity IS NULL, 'MISSING_QUANTITY', NULL),
        if(writes_stock AND a.quantity < 0, 'NEGATIVE_QUANTITY', NULL),
        if(writes AND entity = 'products' AND a.price_raw IS NOT NULL AND a.price IS NULL,
           'INVALID_PRICE', NULL),
        if(writes AND a.updated_at_raw IS NOT NULL AND a.updated_at IS NULL,
           'INVALID_UPDATED_AT', NULL)
    ], lambda label: label IS NOT NULL) AS broken
    FROM (
        SELECT *, op IN ('r', 'c', 'u') AS writes, writes AND entity = 'inventory' AS writes_stock
        FROM envelopes
    )
)
