WITH span AS (
    SELECT min(epoch_us(broker_time)) AS opens, max(epoch_us(broker_time)) - opens AS lasts FROM topic_messages
), delivered AS (
    SELECT *, date_trunc('minute', timestamp) AS minute,
        (epoch_us(broker_time) >= (SELECT opens + lasts // 3 FROM span))::INT
        + (epoch_us(broker_time) >= (SELECT opens + lasts * 2 // 3 FROM span))::INT AS delivery
    FROM decoded_messages
), marked AS (
    SELECT *, coalesce(length(device_type), 0) <= 50 AS stored,
        minute + INTERVAL 3 MINUTE <= max(timestamp) OVER ()
        AND coalesce(minute + INTERVAL 3 MINUTE > max(timestamp) OVER earlier_deliveries, true) AS counted
    FROM delivered
    WINDOW earlier_deliveries AS (ORDER BY delivery GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT sensor_id,
    count(*) FILTER (stored) AS readings,
    count(*) FILTER (stored AND timestamp IS NULL) AS untimed_readings,
    count(DISTINCT minute) FILTER (counted) AS windows,
    count(*) FILTER (stored AND status = 'warning') AS reading_warnings,
    count(*) FILTER (stored AND status = 'malfunction') AS reading_malfunctions,
    count(*) FILTER (counted AND status = 'warning') AS window_warnings,
    count(*) FILTER (counted AND status = 'malfunction') AS window_malfunctions
FROM marked
WHERE stored OR counted
GROUP BY sensor_id
