SELECT sensor_id, cutoff, count(*) AS readings, avg(battery_level) AS battery_mean,
    min(battery_level) AS battery_min, max(battery_level) AS battery_max, max(timestamp) AS latest_at,
    last(status ORDER BY timestamp, topic_partition, topic_offset) AS latest_status
FROM decoded_messages,
    (SELECT date_trunc('second', max(broker_time) - INTERVAL 10 MINUTE) AS cutoff FROM topic_messages)
WHERE sensor_id IS NOT NULL AND timestamp >= cutoff
GROUP BY sensor_id, cutoff
