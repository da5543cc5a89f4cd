WITH first_seen AS (
    SELECT sensor_id,
        min(CASE WHEN broker_time < TIMESTAMP '2025-05-14 02:30:00' THEN 1
                 WHEN broker_time < TIMESTAMP '2025-05-14 03:00:00' THEN 2
                 WHEN broker_time < TIMESTAMP '2025-05-14 03:30:00' THEN 3 ELSE 4 END) AS delivery
    FROM decoded_messages
    WHERE coalesce(length(device_type), 0) <= 50
    GROUP BY sensor_id
)
SELECT number::INTEGER AS refresh, sensor_id,
    row_number() OVER (PARTITION BY number ORDER BY sensor_id NULLS LAST) AS position, number = delivery AS is_new
FROM first_seen JOIN range(1, 5) AS refreshes(number) ON number >= delivery
