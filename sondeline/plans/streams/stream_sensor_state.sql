SELECT timestamp, sensor_id, device_type,
    temperature, humidity, pressure, co2_level, battery_level, status, location_x, location_y,
    min(timestamp) OVER sensor AS first_at, count(*) OVER sensor AS messages
FROM decoded_messages
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (sensor ORDER BY timestamp DESC, topic_partition DESC, topic_offset DESC) = 1
