-- The stored readings with null in place of NaN and infinities.
SELECT id, timestamp, sensor_id, device_type, status,
    CASE WHEN isfinite(COLUMNS('temperature|humidity|pressure|_level|location_'))
         THEN COLUMNS('temperature|humidity|pressure|_level|location_') END
FROM sensor_data
