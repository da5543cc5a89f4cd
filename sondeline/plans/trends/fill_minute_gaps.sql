WITH known AS (
    SELECT sensor_id, metric, date_trunc('minute', window_start) AS minute_start, avg(value) AS value
    FROM finite_windows UNPIVOT (value FOR metric IN (avg_temp, avg_humidity, avg_co2))
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, date_diff('minute', minute_start, lead(minute_start) OVER line) AS minutes,
        lead(value) OVER line AS next_value
    FROM known
    WINDOW line AS (PARTITION BY sensor_id, metric ORDER BY minute_start)
)
SELECT *, false AS filled FROM known
UNION ALL
SELECT sensor_id, metric, minute_start + to_minutes(step), value + (next_value - value) * step / minutes, true
FROM spans JOIN range(1, 6) steps(step) ON step < minutes
WHERE minutes <= 6
