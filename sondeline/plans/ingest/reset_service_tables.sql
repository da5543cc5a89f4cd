WITH marked AS (
    SELECT *, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
        broker_time < TIMESTAMP '2025-05-14 02:59:30' AS first_run,
        max(timestamp) FILTER (first_run) OVER () - INTERVAL 2 MINUTE AS first_mark,
        max(timestamp) OVER () - INTERVAL 2 MINUTE AS last_mark
    FROM decoded_messages
), staged AS (
    SELECT *,
        coalesce(length(device_type), 0) <= 50 AND stage = if(first_run, 'filled', 'resumed') AS is_stored,
        CASE WHEN window_end <= first_mark THEN first_run
             ELSE stage = 'resumed' AND window_end <= last_mark END AS in_window
    FROM marked, (VALUES ('filled'), ('reset'), ('resumed')) AS stages(stage)
)
SELECT stage, sensor_id, count(*) FILTER (is_stored) AS readings,
    count(DISTINCT window_end) FILTER (in_window) AS windows,
    count(*) FILTER (in_window AND status = 'warning') AS window_warnings,
    count(*) FILTER (in_window AND status = 'malfunction') AS window_malfunctions
FROM staged
WHERE is_stored OR in_window
GROUP BY ALL
