WITH leads AS (
    SELECT sensor_id, (epoch_us(timestamp) - epoch_us(broker_time)) / 1e6 AS lead_seconds
    FROM decoded_messages
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT sensor_id, count(*) AS messages, count(*) FILTER (abs(lead_seconds) > 86400) AS reset_messages,
    quantile_disc(round(lead_seconds::DECIMAL(30, 6), 1)::DOUBLE, 0.99)
        FILTER (abs(lead_seconds) <= 86400) AS offset_seconds,
    CASE WHEN offset_seconds > 10 THEN 'fast' WHEN offset_seconds < -10 THEN 'slow'
         WHEN offset_seconds IS NOT NULL THEN 'in_sync' END AS clock
FROM leads
GROUP BY sensor_id
