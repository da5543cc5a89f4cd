SELECT id AS stored_id, * EXCLUDE id FROM sensor_data
UNION ALL
SELECT NULL, timestamp, sensor_id, device_type,
    temperature, humidity, pressure, co2_level, battery_level, status, location_x, location_y
FROM decoded_messages ANTI JOIN sensor_data USING (sensor_id, timestamp)
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND coalesce(length(device_type), 0) <= 50
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp ORDER BY broker_time, topic_partition, topic_offset
) = 1
