WITH lessons_raw AS (SELECT *, message_id AS id FROM ${messages})
SELECT user_id, min(time_stamp) AS first_stamp, max(time_stamp) AS last_stamp, count(*) AS lessons,
       coalesce(sum(length), 0)::BIGINT AS total_chars, avg(wpm) AS avg_wpm
FROM ${lessons_in_sessions}
GROUP BY user_id, session_no
