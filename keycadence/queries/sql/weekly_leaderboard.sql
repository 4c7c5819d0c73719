WITH weeks AS (
    SELECT user_id, date_trunc('week', try_cast(date AS DATE))::DATE AS week, count(*) AS lessons,
           median(speed) / 5 AS median_wpm
    FROM ${dated_lessons} WHERE speed > 0 GROUP BY ALL HAVING lessons >= 5
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY median_wpm DESC, user_id) AS place
    FROM weeks
)
SELECT p.week::VARCHAR AS week_start, p.place, p.user_id, p.lessons, p.median_wpm,
       b.place AS previous_place
FROM placed p LEFT JOIN placed b ON b.user_id = p.user_id AND b.week + 7 = p.week
WHERE p.place <= 10
