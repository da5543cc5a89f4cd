SELECT id, sensor_id, lag(timestamp) OVER in_time AS last_old_at, timestamp AS first_new_at,
    lag(battery_level) OVER in_time AS old_level, battery_level AS new_level, old_level < 5 AS ran_flat
FROM sensor_data
WHERE sensor_id IS NOT NULL AND timestamp >= TIMESTAMP '2001-01-01' AND battery_level BETWEEN 0 AND 100
WINDOW in_time AS (PARTITION BY sensor_id ORDER BY timestamp, id)
QUALIFY new_level - old_level > 20
