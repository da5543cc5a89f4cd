SELECT window_end, sensor_id, metric, value
FROM finite_windows UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_temp, avg_humidity, avg_co2))
WHERE sensor_id IS NOT NULL
