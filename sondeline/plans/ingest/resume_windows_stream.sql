WITH marked AS (
    SELECT *, date_trunc('minute', timestamp) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
        broker_time < TIMESTAMP '2025-05-14 02:59:30' AS first_run,
        max(timestamp) FILTER (first_run) OVER () - INTERVAL 2 MINUTE AS first_mark,
        max(timestamp) OVER () - INTERVAL 2 MINUTE AS last_mark
    FROM decoded_messages
)
SELECT window_start, window_end, sensor_id,
    avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
    avg(co2_level) AS avg_co2, avg(battery_level) AS avg_battery,
    count(*) FILTER (status = 'warning') AS warning_count,
    count(*) FILTER (status = 'malfunction') AS malfunction_count,
    CASE WHEN window_end <= first_mark THEN 1 ELSE 2 END AS written_in_run
FROM marked
WHERE window_end <= last_mark AND (first_run OR written_in_run = 2)
GROUP BY ALL
