WITH fronted AS (
    SELECT sensor_id, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
        max(timestamp) OVER (ORDER BY broker_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM decoded_messages
    WHERE timestamp IS NOT NULL
), judged AS (
    SELECT *, window_end + to_minutes(lateness_minutes) <= front AS too_late
    FROM (SELECT *, unnest([0, 1, 2, 5, 10, 20, 40, 60]) AS lateness_minutes FROM fronted)
)
SELECT lateness_minutes, count(*) AS readings, count(*) FILTER (too_late) AS droppable,
    count(DISTINCT sensor_id) FILTER (too_late) AS affected_sensors, droppable / readings AS droppable_share
FROM judged
GROUP BY lateness_minutes
