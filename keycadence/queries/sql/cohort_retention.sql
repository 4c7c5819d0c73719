WITH months AS (
    SELECT user_id, date_trunc('month', try_cast(date AS DATE)) AS month, avg(wpm) AS wpm
    FROM ${dated_lessons} GROUP BY ALL
), typists AS (
    SELECT user_id, min(month) AS start, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM months GROUP BY user_id
)
SELECT strftime(start, '%Y-%m') AS cohort,
       date_diff('month', start, month) AS month_no, cohort_size,
       count(*) AS active_typists, count(*) / cohort_size AS retention, avg(wpm) AS avg_wpm
FROM months JOIN typists USING (user_id)
GROUP BY start, month, cohort_size
