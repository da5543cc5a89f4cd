SELECT * REPLACE (strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp) FROM tidied_samples
