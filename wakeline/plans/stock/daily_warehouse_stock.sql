-- uses: stock_movements
WITH dated AS (
    SELECT *, (msg_time AT TIME ZONE 'UTC')::DATE AS stock_date FROM stock_movements
), days AS (
    SELECT warehouse_id, stock_date
    FROM (SELECT warehouse_id, min(stock_date) AS opened FROM dated GROUP BY ALL)
    JOIN (SELECT DISTINCT stock_date FROM dated) ON stock_date >= opened
)
SELECT warehouse_id, stock_date,
    coalesce(sum(delta) FILTER (kind = 'receipt'), 0)::BIGINT AS received,
    coalesce(-sum(delta) FILTER (kind = 'issue'), 0)::BIGINT AS issued,
    coalesce(sum(delta) FILTER (kind NOT IN ('receipt', 'issue')), 0)::BIGINT AS other_delta,
    (sum(sum(delta)) OVER (PARTITION BY warehouse_id ORDER BY stock_date))::BIGINT AS closing
FROM days LEFT JOIN dated USING (warehouse_id, stock_date)
GROUP BY warehouse_id, stock_date
