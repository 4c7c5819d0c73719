SELECT user_id, session_no, min(time_stamp) AS first_stamp, max(time_stamp) AS last_stamp,
       count(*) AS lessons, sum(time_ms)::BIGINT AS practice_ms, avg(wpm) AS avg_wpm,
       ${error_rate} AS error_rate
FROM ${lessons_in_sessions}
GROUP BY ALL
