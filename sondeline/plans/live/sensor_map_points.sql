SELECT id, sensor_id, location_x, location_y, co2_level, temperature, humidity, battery_level,
    coalesce(color, '#000000') AS color
FROM finite_readings LEFT JOIN sensor_colors USING (sensor_id)
WHERE sensor_id IS NOT NULL AND location_x IS NOT NULL AND location_y IS NOT NULL
