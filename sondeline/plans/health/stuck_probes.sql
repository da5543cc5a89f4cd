WITH kept AS (
    SELECT * FROM finite_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY sensor_id, timestamp)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, metric ORDER BY timestamp)
        - row_number() OVER (PARTITION BY sensor_id, metric, value ORDER BY timestamp) AS island
    FROM kept UNPIVOT (value FOR metric IN (temperature, humidity, pressure, co2_level))
)
SELECT sensor_id, metric, min(timestamp) AS started_at, max(timestamp) AS last_at, value AS stuck_value,
    count(*) AS readings
FROM numbered
GROUP BY sensor_id, metric, value, island
HAVING readings >= 10
