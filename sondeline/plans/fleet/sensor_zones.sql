WITH RECURSIVE sensors AS (
    SELECT sensor_id, last(location_x ORDER BY timestamp, id) AS x, last(location_y ORDER BY timestamp, id) AS y
    FROM sensor_data
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(location_x) AND isfinite(location_y)
    GROUP BY sensor_id
), links AS (
    SELECT a.sensor_id AS here, b.sensor_id AS there
    FROM sensors a JOIN sensors b ON (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1
), reached(origin, sensor_id) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = sensor_id
)
SELECT sensor_id, x AS location_x, y AS location_y, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_sensors
FROM sensors JOIN (SELECT sensor_id, min(origin) AS zone_id FROM reached GROUP BY sensor_id) USING (sensor_id)
