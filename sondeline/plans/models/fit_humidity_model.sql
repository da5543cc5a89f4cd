WITH taken AS (
    SELECT sensor_id, temperature - 20 AS warmth, humidity
    FROM sensor_data
    WHERE status = 'normal' AND isfinite(temperature) AND isfinite(humidity)
), lines AS (
    SELECT sensor_id, regr_slope(humidity, warmth) AS slope, regr_intercept(humidity, warmth) AS humidity_at_20
    FROM taken
    GROUP BY sensor_id
    HAVING count(*) >= 10 AND count(DISTINCT warmth) > 1
)
SELECT sensor_id, count(*) AS readings, slope, humidity_at_20,
    sqrt(avg(pow(humidity - humidity_at_20 - slope * warmth, 2))) AS rmse,
    CASE WHEN count(DISTINCT humidity) > 1 THEN pow(corr(humidity, warmth), 2) END AS r2
FROM taken JOIN lines USING (sensor_id)
GROUP BY sensor_id, slope, humidity_at_20
