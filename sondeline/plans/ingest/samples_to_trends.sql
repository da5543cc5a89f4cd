WITH closed AS (
    SELECT date_trunc('minute', timestamp) AS minute, sensor_id,
        avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
        avg(co2_level) AS avg_co2, avg(battery_level) AS avg_battery,
        count(*) FILTER (status = 'warning') AS warning_count,
        count(*) FILTER (status = 'malfunction') AS malfunction_count
    FROM tidied_samples
    WHERE minute + INTERVAL 3 MINUTE <= (SELECT max(timestamp) FROM tidied_samples)
    GROUP BY minute, sensor_id
), per_sensor AS (
    SELECT sensor_id, count(*) AS windows, avg(COLUMNS('^avg_')), sum(COLUMNS('_count$'))::BIGINT
    FROM closed
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
)
SELECT *, warning_count / nullif(sum(warning_count) OVER (), 0) AS warning_share FROM per_sensor
