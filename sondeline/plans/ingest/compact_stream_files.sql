WITH stored AS (
    SELECT *, date_trunc('hour', timestamp) AS hour_start, broker_time < TIMESTAMP '2025-05-14 02:59:30' AS first_run
    FROM decoded_messages
    WHERE coalesce(length(device_type), 0) <= 50
), judged AS (
    SELECT *,
        CASE WHEN bool_and(first_run) OVER in_hour THEN 'kept'
             WHEN bool_or(first_run) OVER in_hour THEN 'merged' ELSE 'added' END AS action
    FROM stored
    WINDOW in_hour AS (PARTITION BY hour_start)
)
SELECT hour_start, sensor_id, count(*) AS readings, count(DISTINCT (topic_partition, topic_offset)) AS positions,
    min(timestamp) AS first_at, max(timestamp) AS last_at, action
FROM judged
GROUP BY ALL
