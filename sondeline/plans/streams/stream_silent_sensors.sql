WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS pause
    FROM decoded_messages
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 2 MINUTE) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS stretch
    FROM marked
)
SELECT sensor_id, min(timestamp) AS started_at, max(timestamp) AS last_at,
    last_at + INTERVAL 2 MINUTE AS silent_at, count(*) AS readings,
    count(*) FILTER (status = 'malfunction') AS malfunction_count, min(battery_level) AS min_battery
FROM numbered
GROUP BY sensor_id, stretch
HAVING silent_at <= (SELECT date_trunc('millisecond', max(timestamp)) FROM marked) - INTERVAL 2 MINUTE
