WITH marked AS (
    SELECT *, battery_level - lag(battery_level) OVER in_time > 20
        OR timestamp > lag(timestamp) OVER in_time + INTERVAL 24 HOUR AS is_new
    FROM sensor_data
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND battery_level > 0 AND battery_level <= 100
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY timestamp, id)
), last_stretches AS (
    SELECT *, (epoch_us(timestamp) - epoch_us(max(timestamp) OVER sensor)) / 3.6e9 AS hours
    FROM marked
    WINDOW sensor AS (PARTITION BY sensor_id)
    QUALIFY count(*) FILTER (is_new) OVER (sensor ORDER BY timestamp, id) = count(*) FILTER (is_new) OVER sensor
)
SELECT sensor_id, count(*) AS readings, min(timestamp) AS since, max(timestamp) AS last_at,
    -regr_slope(battery_level, hours) AS drain_per_hour, regr_intercept(battery_level, hours) AS fitted_level,
    CASE WHEN fitted_level <= 5 THEN 0 WHEN drain_per_hour >= 0.01 THEN (fitted_level - 5) / drain_per_hour END
        AS hours_left
FROM last_stretches
GROUP BY sensor_id
HAVING count(DISTINCT timestamp) >= 10
