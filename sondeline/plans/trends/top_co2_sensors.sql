WITH peaks AS (
    SELECT date_trunc('hour', window_start) AS hour_start, sensor_id, max(avg_co2) AS peak_co2,
        first(window_start ORDER BY avg_co2 DESC, window_start) AS peak_at
    FROM sensor_data_agg
    WHERE sensor_id IS NOT NULL AND isfinite(avg_co2)
    GROUP BY hour_start, sensor_id
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY peak_co2 DESC, sensor_id))::INTEGER AS position,
    sensor_id, peak_co2, peak_at
FROM peaks
QUALIFY position <= 10
