-- uses: changes
WITH RECURSIVE touches AS (
    SELECT DISTINCT tx_id, entity, id,
        to_timestamp(3600 * floor(epoch(min(msg_time) OVER (PARTITION BY tx_id)) / 3600))
            AS hour_start
    FROM changes
    WHERE op <> 'r' AND tx_id IS NOT NULL
), neighbours AS (
    SELECT tx_id, min(tx_id) OVER (PARTITION BY hour_start, entity, id) AS other FROM touches
), links AS (
    FROM neighbours UNION SELECT other, tx_id FROM neighbours
), reach AS (
    SELECT tx_id, tx_id AS origin FROM links GROUP BY tx_id HAVING min(other) = tx_id
    UNION
    SELECT other, origin FROM reach JOIN links USING (tx_id)
)
SELECT tx_id, hour_start, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach JOIN (SELECT DISTINCT tx_id, hour_start FROM touches) USING (tx_id)
GROUP BY tx_id, hour_start
