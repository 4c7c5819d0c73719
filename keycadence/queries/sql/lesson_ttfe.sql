SELECT user_id, time_stamp, left(time_stamp, 10) AS day, min(time_to_type_ms) AS ttfe_lesson,
       count(*) AS missed_rows
FROM keystats_raw
WHERE miss_count > 0
GROUP BY ALL
