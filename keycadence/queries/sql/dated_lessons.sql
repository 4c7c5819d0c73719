SELECT *, left(time_stamp, 10) AS date, speed / 5 AS wpm FROM lessons_raw WHERE ${is_dated}
