WITH key_rows AS ${dated_key_rows}, stamps AS (
    SELECT DISTINCT user_id, time_stamp, date FROM key_rows
), pairs AS (
    SELECT user_id, key, sum(hit_count + miss_count)::BIGINT AS attempts, max(date) AS last_date,
           max(max(date)) OVER (PARTITION BY user_id) AS typist_last_date
    FROM key_rows GROUP BY user_id, key
)
SELECT *, typist_last_date::DATE - last_date::DATE AS idle_days,
       (SELECT count(*) FROM stamps s WHERE s.user_id = pairs.user_id AND s.date > last_date)
           AS lessons_since
FROM pairs
WHERE idle_days >= 14
