-- What the two raw tables hold of each typist.
SELECT user_id, sum(lesson_rows)::BIGINT AS lesson_rows, sum(key_rows)::BIGINT AS key_rows,
       sum(errors)::BIGINT AS errors, sum(misses)::BIGINT AS misses,
       sum(if(s.lesson_rows = 0 OR time_stamp IS NULL, s.key_rows, 0))::BIGINT AS orphan_key_rows,
       max(time_stamp) FILTER (s.lesson_rows > 0) AS mark
FROM stamp_counts s GROUP BY user_id
