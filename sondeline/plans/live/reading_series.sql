SELECT id, timestamp, sensor_id, metric, value
FROM finite_readings UNPIVOT INCLUDE NULLS (value FOR metric IN (temperature, humidity, co2_level, pressure))
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
