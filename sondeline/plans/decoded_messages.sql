-- Each message with the time and the status that it is stored with.
SELECT *,
    CASE WHEN regexp_full_match(sent_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{1,6}')
         THEN TRY_CAST(sent_time AS TIMESTAMP) END AS timestamp,
    CASE WHEN sent_status IN ('warning', 'malfunction') THEN sent_status ELSE 'normal' END AS status
FROM parsed_messages
