WITH marked AS (
    SELECT *, date_trunc('minute', timestamp) AS minute, coalesce(length(device_type), 0) <= 50 AS stored,
        minute + INTERVAL 3 MINUTE <= max(timestamp) OVER () AS closed
    FROM decoded_messages
)
SELECT sensor_id,
    count(*) FILTER (stored) AS readings,
    count(*) FILTER (stored AND timestamp IS NULL) AS untimed_readings,
    count(DISTINCT minute) FILTER (closed) AS windows,
    count(*) FILTER (stored AND status = 'warning') AS reading_warnings,
    count(*) FILTER (stored AND status = 'malfunction') AS reading_malfunctions,
    count(*) FILTER (closed AND status = 'warning') AS window_warnings,
    count(*) FILTER (closed AND status = 'malfunction') AS window_malfunctions
FROM marked
WHERE stored OR closed
GROUP BY sensor_id
