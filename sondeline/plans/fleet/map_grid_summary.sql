SELECT date_trunc('hour', timestamp) AS hour_start,
    least(floor(location_x / 5), 19)::INTEGER AS cell_x, least(floor(location_y / 5), 19)::INTEGER AS cell_y,
    count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
    count(*) FILTER (status = 'warning') AS warning_count,
    avg(temperature) AS avg_temp, avg(co2_level) AS avg_co2, max(co2_level) AS max_co2
FROM finite_readings
WHERE timestamp IS NOT NULL AND location_x BETWEEN 0 AND 100 AND location_y BETWEEN 0 AND 100
GROUP BY hour_start, cell_x, cell_y
