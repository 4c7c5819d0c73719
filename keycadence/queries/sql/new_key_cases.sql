-- The new-key latency prediction without its prediction.
WITH pairs AS (
    SELECT user_id, key, avg(time_to_type_ms) FILTER (date < '2024-08-01') AS past,
           avg(time_to_type_ms) FILTER (date >= '2024-08-01') AS actual_latency
    FROM ${dated_key_rows} WHERE time_to_type_ms > 0 GROUP BY ALL
)
SELECT user_id, key, actual_latency, avg(past) OVER (PARTITION BY user_id) AS typist_baseline,
       avg(past) OVER (PARTITION BY key) AS key_baseline
FROM pairs
QUALIFY past IS NULL AND typist_baseline IS NOT NULL AND key_baseline IS NOT NULL
