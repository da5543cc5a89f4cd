WITH RECURSIVE warned AS (
    SELECT id, sensor_id, timestamp, location_x AS x, location_y AS y, co2_level
    FROM finite_readings
    WHERE status = 'warning' AND sensor_id IS NOT NULL AND timestamp IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), links AS (
    SELECT a.id AS here, b.id AS there
    FROM warned a JOIN warned b
        ON b.timestamp BETWEEN a.timestamp - INTERVAL 1 MINUTE AND a.timestamp + INTERVAL 1 MINUTE
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1
), reached(origin, id) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = id
)
SELECT incident_id, min(timestamp) AS started_at, max(timestamp) AS last_at, count(*) AS warnings,
    count(DISTINCT sensor_id) AS sensors, max(co2_level) AS max_co2
FROM warned JOIN (SELECT id, min(origin) AS incident_id FROM reached GROUP BY id) USING (id)
GROUP BY incident_id
