WITH days AS (
    SELECT user_id, try_cast(date AS DATE) AS day,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY date)::INTEGER AS streak
    FROM ${dated_lessons}
), streaks AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days,
           count(*) AS lessons
    FROM days GROUP BY user_id, streak
)
SELECT user_id, first_day::VARCHAR AS first_date, last_day::VARCHAR AS last_date, days, lessons,
       first_day - lag(last_day) OVER (PARTITION BY user_id ORDER BY first_day) - 1 AS break_days,
       row_number() OVER (PARTITION BY user_id ORDER BY days DESC, first_day) = 1 AS is_longest
FROM streaks
