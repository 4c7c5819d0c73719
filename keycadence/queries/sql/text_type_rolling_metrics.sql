SELECT *, avg(avg_wpm) OVER last_7 AS rolling_7d_wpm, avg(avg_wpm) OVER last_30 AS rolling_30d_wpm,
       avg(error_rate) OVER last_7 AS rolling_7d_error_rate,
       avg(error_rate) OVER last_30 AS rolling_30d_error_rate
FROM (SELECT user_id, text_type, date, count(*) AS num_lessons, avg(wpm) AS avg_wpm,
             ${error_rate} AS error_rate
      FROM ${dated_lessons} GROUP BY ALL)
WINDOW last_7 AS (PARTITION BY user_id, text_type ORDER BY date ROWS 6 PRECEDING),
       last_30 AS (PARTITION BY user_id, text_type ORDER BY date ROWS 29 PRECEDING)
