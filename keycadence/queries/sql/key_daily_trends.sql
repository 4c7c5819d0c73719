SELECT *, avg(miss_rate) OVER (days ROWS 6 PRECEDING) AS rolling_7d_miss_rate,
       avg(avg_latency) OVER (days ROWS 6 PRECEDING) AS rolling_7d_latency,
       coalesce(sum(attempts) OVER days, 0)::BIGINT AS attempts_so_far
FROM (SELECT user_id, key, date, sum(hit_count + miss_count)::BIGINT AS attempts,
             sum(miss_count)::BIGINT AS errors, ${miss_rate} AS miss_rate,
             avg(time_to_type_ms) AS avg_latency
      FROM ${dated_key_rows} GROUP BY ALL)
WINDOW days AS (PARTITION BY user_id, key ORDER BY date)
