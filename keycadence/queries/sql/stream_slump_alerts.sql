WITH levels AS (
    SELECT message_id, user_id, time_stamp, row_number() OVER arrivals AS lesson_no,
           avg(speed / 5) OVER (arrivals ROWS 2 PRECEDING) AS recent_wpm,
           avg(speed / 5) OVER (arrivals ROWS BETWEEN 12 PRECEDING AND 3 PRECEDING) AS usual_wpm,
           lesson_no >= 13 AND 0.9 * usual_wpm - recent_wpm > 1e-9 AS slump
    FROM ${messages}
    WHERE speed > 0
    WINDOW arrivals AS (PARTITION BY user_id ORDER BY received_at, message_id)
)
SELECT message_id, user_id, time_stamp, recent_wpm, usual_wpm
FROM levels
QUALIFY slump AND NOT lag(slump) OVER (PARTITION BY user_id ORDER BY lesson_no)
