WITH current_runs AS (
    SELECT * FROM sensor_data
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, id DESC)
        = row_number() OVER (PARTITION BY sensor_id, status ORDER BY timestamp DESC, id DESC)
)
SELECT sensor_id, status,
    'Capteur ' || sensor_id || ' - '
        || CASE status WHEN 'warning' THEN 'WARNING' WHEN 'malfunction' THEN 'PANNE' END AS alert,
    max(timestamp) AS latest_at, min(timestamp) AS since, count(*) AS readings
FROM current_runs
WHERE status IN ('warning', 'malfunction')
GROUP BY sensor_id, status
