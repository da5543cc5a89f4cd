WITH measured AS (
    SELECT sensor_id, date_trunc('minute', timestamp) AS window_start, count(*) AS reading_rows,
        count(*) FILTER (status IN ('warning', 'malfunction')) AS reading_alerts, avg(co2_level) AS reading_co2
    FROM finite_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT sensor_id, window_start, count(*) AS window_rows,
        max(warning_count::BIGINT + malfunction_count) AS stored_alerts, max(avg_co2) AS stored_co2
    FROM finite_windows
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, window_start, coalesce(reading_rows, 0) AS readings, coalesce(window_rows, 0) AS stored_rows,
    reading_alerts, stored_alerts, reading_co2, stored_co2,
    CASE WHEN stored_rows = 0 THEN 'window_missing'
         WHEN readings = 0 THEN 'readings_missing'
         WHEN stored_rows > 1 THEN 'repeated'
         WHEN reading_alerts <> stored_alerts THEN 'alerts_differ'
         WHEN (reading_co2 IS NULL) <> (stored_co2 IS NULL)
              OR abs(reading_co2 - stored_co2) > 0.01 * abs(reading_co2) THEN 'co2_differs'
         ELSE 'agrees' END AS finding
FROM measured FULL JOIN stored USING (sensor_id, window_start)
