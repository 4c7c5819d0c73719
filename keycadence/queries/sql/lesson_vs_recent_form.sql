WITH forms AS (
    SELECT user_id, date AS form_date,
           avg(avg(wpm)) OVER (PARTITION BY user_id ORDER BY date ROWS 6 PRECEDING) AS form_wpm
    FROM ${dated_lessons} WHERE speed > 0 GROUP BY user_id, date
), arrivals AS (
    SELECT message_id, user_id, left(time_stamp, 10) AS date, speed / 5 AS wpm
    FROM ${messages} WHERE speed > 0 AND ${is_dated}
)
SELECT a.*, form_date, form_wpm, wpm / form_wpm AS ratio
FROM arrivals a ASOF LEFT JOIN forms f ON f.user_id = a.user_id AND a.date > f.form_date
