WITH timed AS (
    SELECT sensor_id, status, lag(status) OVER in_time AS status_before,
        coalesce(epoch_us(lead(timestamp) OVER in_time) - epoch_us(timestamp), 0) / 1e6 AS seconds
    FROM sensor_data
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY timestamp, id)
)
SELECT sensor_id,
    sum(CASE WHEN status <> 'malfunction' THEN least(seconds, 120) ELSE 0 END) AS up_seconds,
    sum(CASE WHEN status = 'malfunction' THEN least(seconds, 120) ELSE 0 END) AS down_seconds,
    sum(greatest(seconds - 120, 0)) AS silent_seconds,
    count(*) FILTER (status = 'malfunction' AND status_before IS DISTINCT FROM 'malfunction') AS failures,
    up_seconds / nullif(sum(seconds), 0) AS availability,
    up_seconds / nullif(failures, 0) AS seconds_between_failures
FROM timed
GROUP BY sensor_id
