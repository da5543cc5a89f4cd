WITH kept AS (SELECT * FROM decoded_messages WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT date_trunc('minute', timestamp) - to_minutes(back) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, sensor_id, count(*) AS readings,
    avg(temperature) AS avg_temp, avg(co2_level) AS avg_co2, max(co2_level) AS max_co2,
    min(battery_level) AS min_battery, count(*) FILTER (status = 'warning') AS warning_count
FROM kept, range(10) steps(back)
WHERE window_end <= (SELECT max(timestamp) FROM kept) - INTERVAL 2 MINUTE
GROUP BY window_start, sensor_id
