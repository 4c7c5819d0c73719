-- What the three reports hold for each typist.
WITH days AS (
    SELECT user_id, count(*) AS daily_rows, sum(total_keystrokes)::BIGINT AS total_keystrokes,
           coalesce(sum(num_lessons), 0)::BIGINT AS total_lessons, max(date) AS last_date,
           arg_max_null(rolling_7d_wpm, date) FILTER (date IS NOT NULL) AS rolling_7d_wpm,
           arg_max_null(rolling_30d_error_rate, date) FILTER (date IS NOT NULL)
               AS rolling_30d_error_rate
    FROM ${daily_report} GROUP BY user_id
), keys AS (
    SELECT user_id, count(*) AS n FROM ${key_report} GROUP BY user_id
), lists AS (
    SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n, key, weak_score
    FROM ${weak_keys_report} QUALIFY weak_rank = 1
)
SELECT days.*, coalesce(keys.n, 0) AS key_rows, coalesce(lists.n, 0) AS weak_rows,
       lists.key AS weakest_key, lists.weak_score
FROM days LEFT JOIN keys USING (user_id) LEFT JOIN lists USING (user_id)
