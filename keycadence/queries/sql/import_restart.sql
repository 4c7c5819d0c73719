WITH all_lessons AS ${lessons_after_import}, all_keystats AS ${keystats_after_import}
SELECT user_id, left(time_stamp, 10) AS day, sum(lesson_rows)::BIGINT AS lesson_rows,
       sum(key_rows)::BIGINT AS key_rows, sum(chars)::BIGINT AS total_chars,
       sum(hits)::BIGINT AS total_hits
FROM (WITH lessons_raw AS (FROM all_lessons), keystats_raw AS (FROM all_keystats)
      FROM ${lesson_key_reconciliation})
GROUP BY ALL
