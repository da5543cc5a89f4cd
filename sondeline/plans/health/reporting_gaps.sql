WITH times AS (
    SELECT DISTINCT sensor_id, timestamp FROM sensor_data WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT sensor_id, timestamp AS gap_start,
    lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS gap_end,
    (epoch_us(coalesce(gap_end, TIMESTAMP '2025-05-14 02:00:00')) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM times
QUALIFY gap_seconds > 120
