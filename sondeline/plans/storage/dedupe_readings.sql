SELECT min(id) AS id, COLUMNS(* EXCLUDE id), count(*) AS copies
FROM sensor_data
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT *, 1 FROM sensor_data WHERE sensor_id IS NULL OR timestamp IS NULL
