WITH timed AS (
    SELECT * REPLACE (TRY_CAST(sent_time AS TIMESTAMP) AS timestamp)
    FROM decoded_messages
    WHERE regexp_full_match(sent_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
)
SELECT timestamp, sensor_id, device_type,
    temperature, humidity, pressure, co2_level, battery_level, status, location_x, location_y
FROM timed
WHERE timestamp IS NOT NULL
