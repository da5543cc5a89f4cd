WITH newest AS (
    SELECT * FROM finite_readings
    WHERE sensor_id IS NOT NULL AND timestamp >= TIMESTAMP '2025-05-14 01:50:00'
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, id DESC) = 1
)
SELECT sensor_id, timestamp AS latest_at, status,
    printf('%.1f', temperature) AS temperature_text,
    printf('%.1f', humidity) AS humidity_text,
    printf('%.2f', pressure) AS pressure_text,
    printf('%.0f', co2_level) AS co2_text,
    printf('%.1f', battery_level) AS battery_text,
    'Capteur ' || sensor_id || ' - '
        || CASE status WHEN 'warning' THEN 'WARNING' WHEN 'malfunction' THEN 'PANNE' END AS alert
FROM newest
