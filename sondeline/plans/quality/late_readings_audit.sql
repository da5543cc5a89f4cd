WITH fronted AS (
    SELECT sensor_id, timestamp,
        max(timestamp) OVER (ORDER BY broker_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM decoded_messages
    WHERE timestamp IS NOT NULL
)
SELECT sensor_id, count(*) AS readings,
    count(*) FILTER (timestamp < front - INTERVAL 2 MINUTE) AS late,
    count(*) FILTER (date_trunc('minute', timestamp) + INTERVAL 3 MINUTE <= front) AS droppable,
    greatest(max(epoch_us(front) - epoch_us(timestamp)), 0) / 1e6 AS max_lag_seconds
FROM fronted
GROUP BY sensor_id
