WITH from_lessons AS (
    SELECT user_id, left(time_stamp, 10) AS day, count(*) AS num_lessons, sum(length) AS chars,
           sum(errors) AS mistakes, avg(speed / 5) AS avg_wpm, ${error_rate} AS error_rate
    FROM lessons_raw GROUP BY ALL
), from_keys AS (
    SELECT user_id, left(time_stamp, 10) AS day, sum(hit_count + miss_count) AS keystrokes,
           avg(time_to_type_ms) AS avg_latency
    FROM keystats_raw GROUP BY ALL
), first_errors AS (
    SELECT user_id, left(time_stamp, 10) AS day, avg(least_latency) AS ttfe
    FROM (SELECT user_id, time_stamp, min(time_to_type_ms) AS least_latency
          FROM keystats_raw WHERE miss_count > 0 AND time_stamp IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT d.user_id, d.day, num_lessons, coalesce(chars, 0)::BIGINT AS total_chars,
       coalesce(mistakes, 0)::BIGINT AS total_errors, avg_wpm,
       coalesce(keystrokes, 0)::BIGINT AS total_keystrokes, avg_latency, ttfe, error_rate,
       1 - error_rate AS avg_accuracy
FROM (SELECT user_id, day FROM from_lessons UNION SELECT user_id, day FROM from_keys) d
LEFT JOIN from_lessons l ON l.user_id = d.user_id AND l.day IS NOT DISTINCT FROM d.day
LEFT JOIN from_keys k ON k.user_id = d.user_id AND k.day IS NOT DISTINCT FROM d.day
LEFT JOIN first_errors f ON f.user_id = d.user_id AND f.day = d.day
