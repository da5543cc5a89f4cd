WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp, id) AS place,
        place - row_number() OVER (PARTITION BY sensor_id, status ORDER BY timestamp, id) AS island
    FROM sensor_data
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
), runs AS (
    SELECT sensor_id, status, min(timestamp) AS started_at, max(timestamp) AS last_at, count(*) AS readings,
        max(place) AS last_place
    FROM numbered
    WHERE status IN ('warning', 'malfunction')
    GROUP BY sensor_id, status, island
)
SELECT r.sensor_id, row_number() OVER (PARTITION BY r.sensor_id ORDER BY last_place) AS episode, r.status,
    started_at, last_at, readings, n.timestamp AS ended_at, n.status AS next_status
FROM runs r LEFT JOIN numbered n ON n.sensor_id = r.sensor_id AND n.place = last_place + 1
