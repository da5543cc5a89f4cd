WITH covered AS (
    SELECT request_id, count(*) AS readings
    FROM dashboard_requests q JOIN sensor_data r
        ON r.timestamp BETWEEN date_trunc('second', requested_at - to_minutes(range_minutes)) AND requested_at
    WHERE q.sensor_id IS NULL OR q.sensor_id = r.sensor_id
    GROUP BY request_id
)
SELECT date_trunc('minute', requested_at) AS minute_start, count(*) AS requests,
    count(*) FILTER (sensor_id IS NULL) AS fleet_requests, count(*) FILTER (readings IS NULL) AS empty_requests,
    coalesce(sum(readings), 0)::BIGINT AS readings_served, coalesce(max(readings), 0) AS largest_answer
FROM dashboard_requests LEFT JOIN covered USING (request_id)
GROUP BY minute_start
