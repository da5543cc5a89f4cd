SELECT *, row_number() OVER (ORDER BY timestamp, sensor_id NULLS FIRST, id) AS position
FROM sensor_data
WHERE timestamp >= TIMESTAMP '2025-05-14 01:00:00'
