-- uses: letters, reconcile_source_replica
SELECT id AS inventory_id, status, count(source_offset) OVER same_id AS letters,
    error_type, source_offset AS rejected_offset
FROM reconcile_source_replica
LEFT JOIN (
    SELECT *, TRY_CAST(regexp_extract(
        substr(raw_payload, strpos(raw_payload, 'inventory_id')), '^inventory_id["\\: ]*(\d+)', 1
    ) AS BIGINT) AS id
    FROM letters
    WHERE source_topic = 'inventory.public.inventory'
) USING (id)
WHERE entity = 'inventory'
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (same_id ORDER BY source_offset DESC, source_partition DESC) = 1
