SELECT (window_start AT TIME ZONE 'UTC' AT TIME ZONE 'Africa/Tunis')::DATE AS local_day, sensor_id,
    count(*) AS windows, avg(COLUMNS('^avg_')), sum(COLUMNS('_count$'))::BIGINT
FROM finite_windows
WHERE sensor_id IS NOT NULL
GROUP BY local_day, sensor_id
