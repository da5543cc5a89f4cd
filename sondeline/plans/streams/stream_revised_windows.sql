SELECT date_trunc('minute', timestamp) AS window_start, sensor_id, count(*) AS readings,
    avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
    avg(co2_level) AS avg_co2, avg(battery_level) AS avg_battery,
    count(*) FILTER (status = 'warning') AS warning_count,
    count(*) FILTER (status = 'malfunction') AS malfunction_count
FROM decoded_messages
WHERE timestamp IS NOT NULL
GROUP BY window_start, sensor_id
