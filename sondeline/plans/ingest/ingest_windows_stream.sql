SELECT date_trunc('minute', timestamp) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, sensor_id,
    avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
    avg(co2_level) AS avg_co2, avg(battery_level) AS avg_battery,
    count(*) FILTER (status = 'warning') AS warning_count,
    count(*) FILTER (status = 'malfunction') AS malfunction_count
FROM decoded_messages
WHERE window_end <= (SELECT max(timestamp) FROM decoded_messages) - INTERVAL 2 MINUTE
GROUP BY window_start, sensor_id
