SELECT sensor_id, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total
FROM parsed_messages
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
QUALIFY messages * 50 >= total
