SELECT isodow(instant) AS weekday, hour(instant) AS hour, count(*) AS lessons,
       count(DISTINCT user_id) AS typists, avg(wpm) AS avg_wpm,
       avg(speed / usual) AS relative_speed,
       ${error_rate} AS error_rate
FROM (SELECT *, avg(speed) OVER (PARTITION BY user_id) AS usual FROM ${numbered_lessons})
GROUP BY ALL
