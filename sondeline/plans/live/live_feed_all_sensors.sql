SELECT count(*) OVER () AS readings, avg(battery_level) OVER () AS battery_mean,
    min(battery_level) OVER () AS battery_min, max(battery_level) OVER () AS battery_max,
    timestamp AS latest_at, sensor_id AS latest_sensor_id, status AS latest_status,
    'Capteur ' || sensor_id || ' - '
        || CASE status WHEN 'warning' THEN 'WARNING' WHEN 'malfunction' THEN 'PANNE' END AS alert,
    '2025-05-14 03:00:00' AS updated_at
FROM finite_readings
WHERE timestamp >= TIMESTAMP '2025-05-14 01:50:00'
ORDER BY timestamp DESC, sensor_id DESC NULLS LAST, id DESC
LIMIT 1
