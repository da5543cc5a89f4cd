SELECT timestamp::DATE AS event_date, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
    min(id) AS min_id, max(id) AS max_id, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM sensor_data
GROUP BY event_date
