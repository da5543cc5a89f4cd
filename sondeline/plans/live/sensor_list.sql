SELECT sensor_id, row_number() OVER (ORDER BY sensor_id NULLS LAST) AS position
FROM sensor_data
GROUP BY sensor_id
