WITH per_sensor AS (
    SELECT sensor_id, count(*) AS windows, avg(COLUMNS('^avg_')), sum(warning_count)::BIGINT AS warning_count
    FROM finite_windows
    WHERE sensor_id IS NOT NULL AND window_end >= TIMESTAMP '2025-05-14 01:50:00'
    GROUP BY sensor_id
)
SELECT *, warning_count / nullif(sum(warning_count) OVER (), 0) AS warning_share FROM per_sensor
