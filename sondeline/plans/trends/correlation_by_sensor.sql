WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS stored_row FROM finite_windows),
long AS (
    SELECT stored_row, sensor_id, metric, value,
        list_position(['avg_temp', 'avg_humidity', 'avg_co2', 'avg_battery'], metric) AS place
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_temp, avg_humidity, avg_co2, avg_battery))
)
SELECT sensor_id, x.metric AS metric_x, y.metric AS metric_y, count(x.value + y.value) AS pairs,
    CASE WHEN count(DISTINCT x.value + 0 * y.value) > 1 AND count(DISTINCT y.value + 0 * x.value) > 1
         THEN corr(x.value, y.value) END AS r
FROM long x JOIN long y USING (stored_row, sensor_id)
WHERE x.place < y.place
GROUP BY sensor_id, metric_x, metric_y
