WITH active AS MATERIALIZED (
    SELECT user_id, try_cast(date AS DATE) AS day, count(*) AS lessons, avg(wpm) AS wpm
    FROM ${dated_lessons} GROUP BY ALL
), reach AS (
    SELECT *, max(day) OVER (PARTITION BY user_id) AS last_day, unnest(range(30))::INTEGER AS age
    FROM active
)
SELECT user_id, (day + age)::VARCHAR AS date,
       coalesce(max(lessons) FILTER (age = 0), 0) AS num_lessons,
       max(wpm) FILTER (age = 0) AS avg_wpm,
       count(*) FILTER (age < 7) AS active_days_7d, count(*) AS active_days_30d,
       avg(wpm) FILTER (age < 7) AS wpm_7d, avg(wpm) AS wpm_30d
FROM reach
WHERE day + age <= last_day
GROUP BY ALL
