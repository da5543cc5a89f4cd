WITH accepted AS (
    SELECT * FROM decoded_messages
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY timestamp > coalesce(max(timestamp) OVER (
        PARTITION BY sensor_id ORDER BY broker_time, topic_partition, topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT topic_partition, topic_offset, sensor_id, timestamp,
    lag(status, 1, 'normal') OVER (PARTITION BY sensor_id ORDER BY timestamp) AS old_status, status AS new_status,
    'Capteur ' || sensor_id || ' - '
        || CASE status WHEN 'warning' THEN 'WARNING' WHEN 'malfunction' THEN 'PANNE' END AS alert
FROM accepted
QUALIFY old_status <> new_status
