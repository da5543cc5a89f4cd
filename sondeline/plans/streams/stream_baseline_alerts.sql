WITH baselines AS (
    SELECT sensor_id, avg(co2_level) AS baseline_mean, stddev_samp(co2_level) AS baseline_stddev
    FROM finite_readings
    GROUP BY sensor_id
    HAVING count(co2_level) >= 30 AND count(DISTINCT co2_level) > 1
)
SELECT topic_partition, topic_offset, sensor_id, timestamp, status, co2_level, baseline_mean, baseline_stddev,
    (co2_level - baseline_mean) / baseline_stddev AS z
FROM decoded_messages JOIN baselines USING (sensor_id)
WHERE timestamp IS NOT NULL AND abs(z) > 3
