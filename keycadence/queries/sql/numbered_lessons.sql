SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time_stamp, id) AS lesson_no
FROM ${stamped_lessons}
WHERE speed > 0
