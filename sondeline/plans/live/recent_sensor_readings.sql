WITH busiest AS (
    SELECT sensor_id FROM sensor_data
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
    ORDER BY count(*) DESC, sensor_id
    LIMIT 1
)
SELECT *, row_number() OVER (ORDER BY timestamp, id) AS position
FROM sensor_data SEMI JOIN busiest USING (sensor_id)
WHERE timestamp >= TIMESTAMP '2025-05-14 01:00:00'
