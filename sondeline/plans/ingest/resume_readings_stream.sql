-- A crash changes nothing, so these are the rows of an uninterrupted run.
SELECT topic_partition, topic_offset, timestamp, sensor_id, device_type,
    temperature, humidity, pressure, co2_level, battery_level, status, location_x, location_y
FROM decoded_messages
WHERE coalesce(length(device_type), 0) <= 50
