SELECT topic_partition, topic_offset, timestamp, sensor_id, device_type,
    temperature, humidity, pressure, co2_level, battery_level, status, location_x, location_y
FROM decoded_messages
