WITH sent AS (
    SELECT broker_time, unnest(list_distinct(json_keys(body))) AS member FROM parsed_messages
)
SELECT member,
    member IN ('timestamp', 'sensor_id', 'device_type', 'temperature', 'humidity', 'pressure', 'co2_level',
               'battery_level', 'status', 'location_x', 'location_y') AS declared,
    count(*) AS messages, min(broker_time) AS first_seen_at, max(broker_time) AS last_seen_at
FROM sent
GROUP BY member
