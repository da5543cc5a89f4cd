WITH covered AS (
    SELECT request_id, w.*
    FROM dashboard_requests q JOIN finite_windows w
        ON window_end BETWEEN date_trunc('second', requested_at - to_minutes(range_minutes)) AND requested_at
    WHERE q.sensor_id IS NULL OR q.sensor_id = w.sensor_id
)
SELECT request_id, count(window_end) AS windows, avg(COLUMNS('^avg_')),
    coalesce(sum(COLUMNS('_count$')), 0)::BIGINT
FROM dashboard_requests LEFT JOIN covered USING (request_id)
GROUP BY request_id
