WITH requests AS (
    SELECT *, date_trunc('second', requested_at - to_minutes(range_minutes)) AS cutoff FROM dashboard_requests
), covered AS (
    SELECT request_id, id, status, battery_level
    FROM requests q JOIN finite_readings r ON r.timestamp BETWEEN cutoff AND requested_at
    WHERE q.sensor_id IS NULL OR q.sensor_id = r.sensor_id
)
SELECT request_id, cutoff, count(id) AS readings, count(*) FILTER (status = 'warning') AS warnings,
    avg(battery_level) AS battery_mean, min(battery_level) AS battery_min, max(battery_level) AS battery_max
FROM requests LEFT JOIN covered USING (request_id)
GROUP BY request_id, cutoff
