-- The device samples as they are published.
WITH finite AS (
    SELECT timestamp, sensor_id, device_type, status,
        CASE WHEN isfinite(COLUMNS('temperature|humidity|pressure|_level|location_'))
             THEN COLUMNS('temperature|humidity|pressure|_level|location_') END
    FROM device_samples
)
SELECT timestamp, sensor_id, device_type, temperature, round_even(humidity, 2) AS humidity, pressure, co2_level,
    CASE WHEN battery_level < 0 THEN 0 ELSE battery_level END AS battery_level,
    CASE WHEN battery_level < 5 THEN 'malfunction' ELSE status END AS status, location_x, location_y
FROM finite
