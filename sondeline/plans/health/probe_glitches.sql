WITH originals AS (
    SELECT min(id) AS id
    FROM sensor_data
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY timestamp, sensor_id, device_type, temperature, humidity, pressure, co2_level, battery_level, status,
        location_x, location_y
), points AS (
    SELECT id, sensor_id, timestamp,
        unnest(['temperature', 'humidity', 'pressure', 'co2_level', 'battery_level']) AS metric,
        unnest([temperature, humidity, pressure, co2_level, battery_level]) AS value,
        unnest([30, 30, 50, 380, 20]) AS step
    FROM finite_readings JOIN originals USING (id)
), flanked AS (
    SELECT *,
        if(lag(timestamp) OVER in_time >= timestamp - INTERVAL 2 MINUTE, lag(value) OVER in_time, NULL) AS earlier,
        if(lead(timestamp) OVER in_time <= timestamp + INTERVAL 2 MINUTE, lead(value) OVER in_time, NULL) AS later
    FROM points
    WHERE value IS NOT NULL
    WINDOW in_time AS (PARTITION BY sensor_id, metric ORDER BY timestamp, id)
)
SELECT id, sensor_id, timestamp, metric, value, coalesce((earlier + later) / 2, earlier, later) AS expected
FROM flanked
WHERE value - earlier > step AND value - later > step OR earlier - value > step AND later - value > step
    OR metric IN ('humidity', 'battery_level') AND value NOT BETWEEN 0 AND 100
