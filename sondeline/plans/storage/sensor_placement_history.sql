WITH kept AS (
    SELECT * FROM finite_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND location_x IS NOT NULL AND location_y IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY sensor_id, timestamp)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY sensor_id, location_x, location_y ORDER BY timestamp) AS island
    FROM kept
), stays AS (
    SELECT sensor_id, location_x, location_y, min(timestamp) AS valid_from, count(*) AS readings
    FROM numbered
    GROUP BY sensor_id, location_x, location_y, island
)
SELECT sensor_id, (row_number() OVER in_time)::INTEGER AS version, location_x, location_y, valid_from,
    lead(valid_from) OVER in_time AS valid_to, readings
FROM stays
WINDOW in_time AS (PARTITION BY sensor_id ORDER BY valid_from)
