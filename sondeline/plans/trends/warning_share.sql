WITH per_sensor AS (
    SELECT sensor_id, sum(warning_count)::BIGINT AS warning_count
    FROM sensor_data_agg
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
)
SELECT sensor_id, warning_count, warning_count / nullif(sum(warning_count) OVER (), 0) AS share,
    rank() OVER (ORDER BY warning_count DESC) AS warning_rank, coalesce(color, '#000000') AS color
FROM per_sensor LEFT JOIN sensor_colors USING (sensor_id)
