SELECT id, timestamp, sensor_id, status,
    CASE status WHEN 'normal' THEN 0 WHEN 'warning' THEN 1 WHEN 'malfunction' THEN 2 END AS severity
FROM sensor_data
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
