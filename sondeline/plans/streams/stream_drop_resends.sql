SELECT DISTINCT timestamp, sensor_id, device_type,
    temperature, humidity, pressure, co2_level, battery_level, status, location_x, location_y
FROM decoded_messages
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
