WITH typists AS (
    SELECT left(time_stamp, 10) AS day, count(DISTINCT user_id) AS typists
    FROM (SELECT user_id, time_stamp FROM lessons_raw
          UNION ALL SELECT user_id, time_stamp FROM keystats_raw)
    GROUP BY ALL
), first_errors AS (
    SELECT day, avg(ttfe_lesson) AS ttfe FROM ${lesson_ttfe} GROUP BY day
), pooled_lessons AS (
    SELECT * REPLACE (0 AS user_id) FROM lessons_raw
), pooled_keystats AS (
    SELECT * REPLACE (0 AS user_id) FROM keystats_raw
), pooled AS (
    WITH lessons_raw AS (FROM pooled_lessons), keystats_raw AS (FROM pooled_keystats)
    FROM ${daily_report}
)
SELECT p.day, p.date, t.typists, p.* EXCLUDE (user_id, day, date) REPLACE (f.ttfe AS ttfe)
FROM pooled p
JOIN typists t ON t.day IS NOT DISTINCT FROM p.day
LEFT JOIN first_errors f ON f.day = p.day
