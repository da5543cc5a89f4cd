SELECT topic_partition, date_trunc('minute', broker_time) AS minute_start, count(*) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) FILTER (timestamp IS NULL) AS untimed,
    quantile_disc(epoch_us(broker_time) - epoch_us(timestamp), 0.5) / 1e6 AS median_delay_seconds,
    max(epoch_us(broker_time) - epoch_us(timestamp)) / 1e6 AS max_delay_seconds
FROM decoded_messages
GROUP BY topic_partition, minute_start
