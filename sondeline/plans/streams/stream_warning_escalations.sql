WITH alarms AS (SELECT DISTINCT sensor_id, timestamp, status FROM decoded_messages)
SELECT m.sensor_id, m.timestamp AS malfunction_at, count(*) AS warnings,
    min(w.timestamp) AS first_warning_at, max(w.timestamp) AS last_warning_at
FROM alarms m JOIN alarms w
    ON w.sensor_id = m.sensor_id AND w.timestamp < m.timestamp AND w.timestamp >= m.timestamp - INTERVAL 2 MINUTE
WHERE m.status = 'malfunction' AND w.status = 'warning'
GROUP BY m.sensor_id, m.timestamp
