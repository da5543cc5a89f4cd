WITH both_sides AS (
    SELECT timestamp, sensor_id, status, temperature, false AS is_new FROM finite_readings
    UNION ALL
    SELECT timestamp, sensor_id, status, temperature, true
    FROM decoded_messages
    WHERE broker_time > TIMESTAMP '2025-05-14 02:00:00'
)
SELECT timestamp::DATE AS event_date, sensor_id, count(*) AS readings,
    count(*) FILTER (status = 'warning') AS warning_count,
    count(*) FILTER (status = 'malfunction') AS malfunction_count,
    min(temperature) AS temp_min, avg(temperature) AS temp_mean, max(temperature) AS temp_max,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM both_sides
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY event_date, sensor_id
