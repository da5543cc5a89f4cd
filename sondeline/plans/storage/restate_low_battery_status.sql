SELECT id, timestamp, sensor_id, battery_level, status AS old_status, 'malfunction' AS new_status
FROM finite_readings
WHERE battery_level < 5 AND status <> 'malfunction'
