SELECT device_type, measure, count(*) AS readings,
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (NOT isfinite(value)) AS non_finite_values,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value, stddev_samp(value) FILTER (isfinite(value)) AS stddev_value
FROM sensor_data
UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, humidity, pressure, co2_level, battery_level))
GROUP BY device_type, measure
