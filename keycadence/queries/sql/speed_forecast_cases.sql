-- The speed forecast without its prediction.
SELECT user_id, date, avg(wpm) AS actual_wpm,
       avg(avg(wpm)) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_wpm
FROM ${dated_lessons}
WHERE speed > 0
GROUP BY user_id, date
WINDOW days AS (PARTITION BY user_id ORDER BY date)
QUALIFY row_number() OVER days > 3 AND date >= '2024-08-01'
