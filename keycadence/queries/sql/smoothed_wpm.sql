WITH RECURSIVE lessons AS MATERIALIZED ${numbered_lessons}, line AS (
    SELECT id, user_id, lesson_no, wpm, wpm AS smoothed_wpm FROM lessons WHERE lesson_no = 1
    UNION ALL
    SELECT l.id, l.user_id, l.lesson_no, l.wpm, 0.1 * l.wpm + 0.9 * line.smoothed_wpm
    FROM line JOIN lessons l ON l.user_id = line.user_id AND l.lesson_no = line.lesson_no + 1
)
FROM line
