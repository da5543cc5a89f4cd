WITH first_try AS (
    SELECT *,
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN timestamp IS NULL THEN 'bad_timestamp'
             WHEN sensor_id IS NULL THEN 'bad_sensor'
             WHEN sent_status NOT IN ('normal', 'warning', 'malfunction') THEN 'unknown_status'
             WHEN length(device_type) > 50 THEN 'long_device_type' END AS first_reason,
        regexp_extract(
            sent_time,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS notation,
        json_extract_string(body, 'sensor_id') AS sent_sensor
    FROM decoded_messages
), second_try AS (
    SELECT topic_partition, topic_offset, first_reason,
        coalesce(TRY_CAST(notation.hours AS INTEGER) * 60 + TRY_CAST(notation.minutes AS INTEGER), 0) AS zone_minutes,
        CASE WHEN zone_minutes <= 18 * 60
             THEN TRY_CAST(notation.clock AS TIMESTAMP) - to_minutes(if(notation.sign = '-', -1, 1) * zone_minutes)
        END AS new_time,
        coalesce(sensor_id, TRY_CAST(regexp_extract(sent_sensor, '^[0-9]{1,18}$') AS BIGINT)) AS new_sensor,
        coalesce(translate(trim(sent_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                 'normal') AS new_status,
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN new_time IS NULL THEN 'bad_timestamp'
             WHEN new_sensor IS NULL THEN 'bad_sensor'
             WHEN new_status NOT IN ('normal', 'warning', 'malfunction') THEN 'unknown_status'
             WHEN length(device_type) > 50 THEN 'long_device_type' END AS remaining_reason
    FROM first_try
    WHERE first_reason IS NOT NULL
)
SELECT topic_partition, topic_offset, first_reason, remaining_reason,
    CASE WHEN remaining_reason IS NULL THEN new_time END AS timestamp,
    CASE WHEN remaining_reason IS NULL THEN new_sensor END AS sensor_id,
    CASE WHEN remaining_reason IS NULL THEN new_status END AS status
FROM second_try
