-- The stored windows with null in place of NaN and infinities.
SELECT window_start, window_end, sensor_id,
    CASE WHEN isfinite(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END,
    warning_count, malfunction_count
FROM sensor_data_agg
