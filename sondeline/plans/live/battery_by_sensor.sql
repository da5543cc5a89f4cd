SELECT CASE grouping(sensor_id) WHEN 1 THEN 'fleet' ELSE 'sensor' END AS scope, sensor_id, count(*) AS readings,
    sum(battery_level) AS battery_sum, avg(battery_level) AS battery_mean,
    min(battery_level) AS battery_min, max(battery_level) AS battery_max,
    last(battery_level ORDER BY timestamp, id) FILTER (timestamp IS NOT NULL) AS battery_latest
FROM sensor_data
WHERE isfinite(battery_level)
GROUP BY ROLLUP (sensor_id)
HAVING readings > 0 AND (scope = 'fleet' OR sensor_id IS NOT NULL)
