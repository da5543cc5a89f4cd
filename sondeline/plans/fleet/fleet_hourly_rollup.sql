WITH hourly AS (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM finite_readings)
SELECT ['hour_device', 'hour', 'device', 'total'][grouping(hour_start, device_type) + 1] AS level,
    hour_start, device_type, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
    count(DISTINCT sensor_id) FILTER (battery_level < 5) AS low_battery_sensors,
    count(*) FILTER (status = 'warning') AS warning_count,
    count(*) FILTER (status = 'malfunction') AS malfunction_count,
    avg(temperature) AS avg_temp, avg(co2_level) AS avg_co2
FROM hourly
WHERE timestamp IS NOT NULL
GROUP BY CUBE (hour_start, device_type)
HAVING readings > 0
