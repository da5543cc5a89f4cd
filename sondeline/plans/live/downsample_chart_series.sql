SELECT sensor_id, metric, time_bucket(INTERVAL 10 MINUTE, timestamp) AS bucket_start, count(*) AS points,
    first(value ORDER BY timestamp, id) AS first_value, last(value ORDER BY timestamp, id) AS last_value,
    min(value) AS min_value, first(timestamp ORDER BY value, timestamp) AS min_at,
    max(value) AS max_value, first(timestamp ORDER BY value DESC, timestamp) AS max_at
FROM finite_readings UNPIVOT (value FOR metric IN (temperature, humidity, co2_level, pressure))
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY sensor_id, metric, bucket_start
