SELECT id, sensor_id, timestamp, status, lag(id) OVER in_time AS previous_id,
    temperature - lag(temperature) OVER in_time AS temp_rise, co2_level - lag(co2_level) OVER in_time AS co2_rise,
    status = 'normal' AS unreported
FROM sensor_data
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(temperature) AND isfinite(co2_level)
WINDOW in_time AS (PARTITION BY sensor_id ORDER BY timestamp, id)
QUALIFY temp_rise >= 5 AND co2_rise >= 200 AND lag(timestamp) OVER in_time >= timestamp - INTERVAL 2 MINUTE
