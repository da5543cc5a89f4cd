SELECT sent_status, status AS stored_status,
    coalesce(status = 'normal' AND lower(trim(sent_status, ' ')) IN ('warning', 'malfunction'), false)
        AS hides_alert,
    count(*) AS messages, count(DISTINCT sensor_id) AS sensors
FROM decoded_messages
GROUP BY sent_status, status
