SELECT *, try_cast(left(time_stamp, 23) AS TIMESTAMP) AS instant, speed / 5 AS wpm
FROM lessons_raw
WHERE ${is_well_formed}
