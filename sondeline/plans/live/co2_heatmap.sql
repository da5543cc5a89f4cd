SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket_start, sensor_id, count(*) AS readings,
    sum(co2_level) AS co2_sum, avg(co2_level) AS co2_mean
FROM sensor_data
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(co2_level)
GROUP BY bucket_start, sensor_id
