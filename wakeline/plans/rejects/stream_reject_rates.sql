-- uses: verdicts
SELECT *, rejected / messages AS reject_rate, messages >= 20 AND 10 * rejected > messages AS alert
FROM (
    SELECT entity, to_timestamp(900 * (floor(epoch(msg_time) / 900) - back)) AS window_start,
        count(*) AS messages, count(error_type) AS rejected,
        count(*) FILTER (error_type = 'MALFORMED_PAYLOAD') AS malformed
    FROM (SELECT entity, msg_time, error_type, unnest([0, 1, 2, 3]) AS back FROM verdicts)
    GROUP BY ALL
)
