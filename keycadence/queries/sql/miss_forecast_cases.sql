-- The miss rate forecast without its prediction.
WITH periods AS (
    SELECT user_id, key, date < '2024-08-01' AS is_past,
           sum(hit_count + miss_count)::BIGINT AS attempts, sum(miss_count) AS misses
    FROM ${dated_key_rows} WHERE hit_count >= 0 AND miss_count >= 0 GROUP BY ALL HAVING attempts > 0
)
SELECT user_id, key, past.attempts AS past_attempts, future.attempts AS future_attempts,
       past.misses / past.attempts AS past_rate,
       (SELECT sum(p.misses) / sum(p.attempts) FROM periods p WHERE p.is_past AND p.key = past.key)
           AS pooled_rate,
       future.misses / future.attempts AS future_rate
FROM periods past JOIN periods future USING (user_id, key)
WHERE past.is_past AND NOT future.is_past
