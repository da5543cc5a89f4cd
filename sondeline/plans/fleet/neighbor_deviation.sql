WITH sensors AS (
    SELECT sensor_id, last(location_x ORDER BY timestamp, id) AS x, last(location_y ORDER BY timestamp, id) AS y,
        avg(temperature) AS temp_mean
    FROM sensor_data
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
        AND isfinite(temperature) AND isfinite(location_x) AND isfinite(location_y)
    GROUP BY sensor_id
), pairs AS (
    SELECT a.sensor_id, b.sensor_id AS neighbor_id,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
        a.temp_mean, b.temp_mean AS neighbor_temp_mean, abs(a.temp_mean - b.temp_mean) > 4 AS deviates
    FROM sensors a JOIN sensors b ON a.sensor_id <> b.sensor_id
)
SELECT sensor_id, (row_number() OVER (PARTITION BY sensor_id ORDER BY distance, neighbor_id))::INTEGER AS position,
    * EXCLUDE sensor_id
FROM pairs
QUALIFY position <= 3
