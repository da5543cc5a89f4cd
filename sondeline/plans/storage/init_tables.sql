WITH stages(stage) AS (VALUES ('created'), ('loaded'), ('reset'))
SELECT stage, 'sensor_data' AS table_name,
    CASE WHEN stage = 'loaded' THEN (SELECT count(*) FROM sensor_data) ELSE 0 END AS row_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE sensor_data)) AS column_names
FROM stages
UNION ALL
SELECT stage, 'sensor_data_agg',
    CASE WHEN stage = 'created' THEN 0 ELSE (SELECT count(*) FROM sensor_data_agg) END,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE sensor_data_agg))
FROM stages
