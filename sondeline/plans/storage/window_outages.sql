WITH filled AS (
    SELECT date_trunc('minute', window_start) AS minute_start, count(*) AS windows FROM sensor_data_agg GROUP BY ALL
)
SELECT minute_start + INTERVAL 1 MINUTE AS outage_start, lead(minute_start) OVER in_time AS outage_end,
    date_diff('minute', outage_start, outage_end) AS minutes,
    windows AS windows_before, lead(windows) OVER in_time AS windows_after
FROM filled
WINDOW in_time AS (ORDER BY minute_start)
QUALIFY minutes > 0
