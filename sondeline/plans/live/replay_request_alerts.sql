WITH newest AS (
    SELECT request_id, arg_max(id, (timestamp, r.sensor_id IS NOT NULL, r.sensor_id, id)) AS id
    FROM dashboard_requests q JOIN sensor_data r
        ON r.timestamp BETWEEN date_trunc('second', requested_at - to_minutes(range_minutes)) AND requested_at
    WHERE q.sensor_id IS NULL OR q.sensor_id = r.sensor_id
    GROUP BY request_id
)
SELECT request_id, id AS reading_id, timestamp AS latest_at, sensor_id AS latest_sensor_id,
    status AS latest_status,
    'Capteur ' || sensor_id || ' - '
        || CASE status WHEN 'warning' THEN 'WARNING' WHEN 'malfunction' THEN 'PANNE' END AS alert
FROM (SELECT request_id FROM dashboard_requests)
LEFT JOIN newest USING (request_id)
LEFT JOIN sensor_data USING (id)
