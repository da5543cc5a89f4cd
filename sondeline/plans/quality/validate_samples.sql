SELECT sensor_id, count(*) AS samples,
    count(*) FILTER (status NOT IN ('normal', 'warning', 'malfunction')) AS unknown_status,
    count(*) FILTER (length(status) > 20) AS long_status,
    count(*) FILTER (length(device_type) > 50) AS long_device_type,
    count(*) FILTER (status NOT IN ('normal', 'warning', 'malfunction') OR length(device_type) > 50) AS rejected,
    samples - rejected AS accepted
FROM device_samples
GROUP BY sensor_id
