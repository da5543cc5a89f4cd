SELECT *, dense_rank() OVER (ORDER BY window_end) AS step
FROM sensor_data_agg
WHERE window_end >= TIMESTAMP '2025-05-14 01:00:00'
