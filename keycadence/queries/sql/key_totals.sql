SELECT user_id, key_char AS key, sum(hit_count + miss_count)::BIGINT AS attempts,
       sum(miss_count)::BIGINT AS errors, avg(time_to_type_ms::DOUBLE) AS avg_latency,
       max(time_stamp) AS last_timestamp, min(time_to_type_ms) FILTER (miss_count > 0) AS ttke,
       ${miss_rate} AS miss_rate
FROM keystats_raw
WHERE key_char <> ''
GROUP BY ALL
