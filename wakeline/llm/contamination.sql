-- What winnowed_contamination returns, for DuckDB, from a join of all windows.
WITH texts AS (
    SELECT *, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), places AS (
    SELECT *, [
        word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
        lead(word, 4) OVER w, lead(word, 5) OVER w, lead(word, 6) OVER w,
        lead(word, 7) OVER w, lead(word, 8) OVER w, lead(word, 9) OVER w
    ] AS ahead
    FROM (
        SELECT is_item, doc_id, item_id, text_no, len(words) AS n_words,
            unnest(words) AS word, unnest(range(len(words))) AS start
        FROM texts
    )
    WINDOW w AS (PARTITION BY text_no ORDER BY start)
), item_windows AS (
    SELECT item_id, least(n_words, 10) AS size, ahead[:size] AS run
    FROM places
    WHERE is_item AND start + size <= n_words
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
        list_sort(list(DISTINCT item_id) FILTER (item_id IS NOT NULL)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM (
            SELECT doc_id, start,
                ahead[:unnest((SELECT list(DISTINCT size) FROM item_windows))] AS run
            FROM places
            WHERE NOT is_item
        )
        JOIN item_windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
