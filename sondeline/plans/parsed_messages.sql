-- Each message with its members as sent. Absent and wrongly typed members are null.
WITH texts AS (SELECT *, TRY(decode(value)) AS text FROM topic_messages),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS document FROM texts),
objects AS (SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body FROM documents),
members AS (
    SELECT *,
        list_transform(
            json_extract(body, ['temperature', 'humidity', 'pressure', 'co2_level', 'battery_level',
                                'location_x', 'location_y']),
            lambda member: CASE WHEN json_type(member) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                     AND isfinite(TRY_CAST(member::VARCHAR AS DOUBLE))
                                THEN TRY_CAST(member::VARCHAR AS DOUBLE) END
        ) AS numbers
    FROM objects
)
SELECT topic_partition, topic_offset, broker_time, value, body, body IS NOT NULL AS readable,
    json_extract_string(body, 'timestamp') AS sent_time,
    CASE WHEN json_type(body, 'sensor_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(body, 'sensor_id') AS BIGINT) END AS sensor_id,
    json_extract_string(body, 'device_type') AS device_type,
    numbers[1] AS temperature, numbers[2] AS humidity, numbers[3] AS pressure, numbers[4] AS co2_level,
    numbers[5] AS battery_level, json_extract_string(body, 'status') AS sent_status,
    numbers[6] AS location_x, numbers[7] AS location_y
FROM members
