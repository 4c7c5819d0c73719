WITH timed AS (
    FROM lessons_raw WHERE speed > 0
), placed AS (
    SELECT *, least(row_number() OVER (sitting ORDER BY instant, id), 20) AS position,
           speed / avg(speed) OVER sitting AS relative_speed
    FROM (WITH lessons_raw AS (FROM timed) FROM ${lessons_in_sessions})
    WINDOW sitting AS (PARTITION BY user_id, session_no)
    QUALIFY count(*) OVER sitting > 1
)
SELECT position, count(*) AS lessons, avg(relative_speed) AS relative_speed,
       ${error_rate} AS error_rate
FROM placed
GROUP BY position
