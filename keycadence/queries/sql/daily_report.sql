WITH days AS (
    SELECT user_id, day, CASE WHEN ${is_dated} THEN day END AS date,
           * EXCLUDE (user_id, day, time_stamp)
    FROM (SELECT *, day AS time_stamp FROM ${day_measures})
)
SELECT *,
       avg(avg_wpm) OVER last_7 AS rolling_7d_wpm,
       avg(avg_wpm) OVER last_30 AS rolling_30d_wpm,
       avg(error_rate) OVER last_7 AS rolling_7d_error_rate,
       avg(error_rate) OVER last_30 AS rolling_30d_error_rate,
       avg(avg_latency) OVER last_7 AS rolling_7d_latency
FROM days
WINDOW last_7 AS (PARTITION BY user_id ORDER BY date NULLS LAST, day NULLS LAST ROWS 6 PRECEDING),
       last_30 AS (PARTITION BY user_id ORDER BY date NULLS LAST, day NULLS LAST ROWS 29 PRECEDING)
