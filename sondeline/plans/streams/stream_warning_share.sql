SELECT sensor_id, count(*) AS readings,
    count(*) FILTER (status = 'warning') AS warning_count,
    count(*) FILTER (status = 'malfunction') AS malfunction_count,
    warning_count / nullif(sum(warning_count) OVER (), 0) AS warning_share
FROM decoded_messages
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
