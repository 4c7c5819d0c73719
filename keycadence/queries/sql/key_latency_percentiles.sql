WITH weighed AS (
    SELECT *, sum(hit_count) OVER (pair ORDER BY time_to_type_ms) AS reached,
           sum(hit_count) OVER pair AS hits
    FROM keystats_raw
    WHERE hit_count > 0 AND time_to_type_ms > 0 AND key_char <> ''
    WINDOW pair AS (PARTITION BY user_id, key_char)
)
SELECT user_id, key_char AS key, sum(hit_count)::BIGINT AS hits,
       sum(hit_count::DOUBLE * time_to_type_ms) / sum(hit_count) AS weighted_latency,
       min(time_to_type_ms) FILTER (reached * 100 >= hits * 50) AS p50_latency,
       min(time_to_type_ms) FILTER (reached * 100 >= hits * 95) AS p95_latency
FROM weighed
GROUP BY user_id, key_char
