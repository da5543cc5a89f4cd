SELECT topic_partition, topic_offset,
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN timestamp IS NULL THEN 'bad_timestamp'
         WHEN sensor_id IS NULL THEN 'bad_sensor'
         WHEN sent_status NOT IN ('normal', 'warning', 'malfunction') THEN 'unknown_status'
         WHEN length(device_type) > 50 THEN 'long_device_type' END AS reason,
    sensor_id, octet_length(value) AS value_bytes
FROM decoded_messages
WHERE reason IS NOT NULL
