WITH records AS (
    FROM ${numbered_lessons}
    QUALIFY lesson_no = 1 OR speed > max(speed) OVER (
        PARTITION BY user_id ORDER BY lesson_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, user_id, time_stamp, lesson_no, wpm, lag(wpm) OVER typist AS previous_wpm,
       lesson_no - lag(lesson_no) OVER typist AS lessons_since
FROM records
WINDOW typist AS (PARTITION BY user_id ORDER BY lesson_no)
