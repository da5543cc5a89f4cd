SELECT *, strftime(timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Africa/Tunis', '%Y-%m-%d %H:%M:%S') AS local_time
FROM sensor_data
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, id DESC) = 1
