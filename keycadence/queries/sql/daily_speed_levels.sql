SELECT user_id, date, ln(median(wpm)) AS level FROM ${dated_lessons} WHERE speed > 0 GROUP BY ALL
