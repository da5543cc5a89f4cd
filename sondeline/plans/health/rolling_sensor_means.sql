SELECT id, sensor_id, timestamp, count(*) OVER frame AS readings,
    avg(temperature) OVER frame AS temp_mean, avg(co2_level) OVER frame AS co2_mean
FROM finite_readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW frame AS (PARTITION BY sensor_id ORDER BY timestamp RANGE INTERVAL 10 MINUTE PRECEDING)
