WITH fresh AS (
    SELECT date_trunc('minute', timestamp) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
        sensor_id,
        avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
        avg(co2_level) AS avg_co2, avg(battery_level) AS avg_battery,
        count(*) FILTER (status = 'warning') AS warning_count,
        count(*) FILTER (status = 'malfunction') AS malfunction_count
    FROM finite_readings
    WHERE timestamp IS NOT NULL
    GROUP BY window_start, sensor_id
)
SELECT *,
    CASE WHEN EXISTS (
        FROM sensor_data_agg s
        WHERE s.window_start = f.window_start AND s.sensor_id IS NOT DISTINCT FROM f.sensor_id
    ) THEN 'replaced' ELSE 'inserted' END AS action
FROM fresh f
UNION ALL
SELECT *, 'kept'
FROM sensor_data_agg s
ANTI JOIN fresh f ON s.window_start = f.window_start AND s.sensor_id IS NOT DISTINCT FROM f.sensor_id
