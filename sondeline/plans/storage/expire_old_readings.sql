SELECT date_trunc('hour', timestamp) AS hour_start, sensor_id, count(*) AS readings,
    avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
    avg(co2_level) AS avg_co2, avg(battery_level) AS avg_battery,
    count(*) FILTER (status = 'warning') AS warning_count,
    count(*) FILTER (status = 'malfunction') AS malfunction_count
FROM finite_readings
WHERE timestamp < TIMESTAMP '2025-05-14 00:00:00'
GROUP BY hour_start, sensor_id
