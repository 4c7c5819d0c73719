WITH totals AS (
    SELECT user_id, time_stamp, count(is_lesson) AS lesson_rows, count(is_key_row) AS key_rows,
           coalesce(sum(length), 0)::BIGINT AS chars, coalesce(sum(errors), 0)::BIGINT AS errors,
           coalesce(sum(hit_count), 0)::BIGINT AS hits,
           coalesce(sum(miss_count), 0)::BIGINT AS misses
    FROM (SELECT *, true AS is_lesson FROM lessons_raw
          UNION ALL BY NAME SELECT *, true AS is_key_row FROM keystats_raw)
    GROUP BY ALL
)
SELECT *, CASE WHEN lesson_rows = 0 THEN 'no_lesson' WHEN key_rows = 0 THEN 'no_key_rows'
               WHEN chars <> hits THEN 'chars_differ' WHEN errors <> misses THEN 'errors_differ'
               ELSE 'match' END AS status
FROM totals
