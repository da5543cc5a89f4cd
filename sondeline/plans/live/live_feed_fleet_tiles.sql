SELECT minutes::INTEGER AS range_minutes, printf('%.1f', avg(battery_level)) AS battery_mean_text,
    printf('%.1f', min(battery_level)) AS battery_min_text, printf('%.1f', max(battery_level)) AS battery_max_text
FROM finite_readings JOIN range(1, 61) AS ranges(minutes)
    ON timestamp >= TIMESTAMP '2025-05-14 02:00:00' - to_minutes(minutes)
GROUP BY minutes
