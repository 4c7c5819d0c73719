SELECT user_id, hand, finger, key_row, count(*) AS entries,
       sum(hit_count + miss_count)::BIGINT AS attempts, sum(miss_count)::BIGINT AS errors,
       ${miss_rate} AS miss_rate, avg(time_to_type_ms) AS avg_latency
FROM ${key_rows_with_layout} k
LEFT JOIN layout_keys p ON p.layout = lower(trim(k.layout, ' ')) AND p.code_point = k.code_point
GROUP BY ALL
