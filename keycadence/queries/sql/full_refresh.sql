WITH all_lessons AS ${lessons_after_import}, all_keystats AS ${keystats_after_import}
SELECT user_id,
       CASE WHEN i.status = 'rejected' THEN 'failed' WHEN changed THEN 'published'
            ELSE 'unchanged' END AS status,
       coalesce(new_lessons, 0) AS new_lessons, coalesce(daily_rows, 0) AS daily_rows,
       coalesce(key_rows, 0) AS key_rows, coalesce(weak_rows, 0) AS weak_rows,
       coalesce(p.total_lessons, 0) AS total_lessons, last_date, rolling_7d_wpm, weakest_key
FROM (WITH lessons_raw AS (FROM all_lessons), keystats_raw AS (FROM all_keystats)
      FROM ${published_summary}) p
FULL JOIN ${incremental_import} i USING (user_id)
LEFT JOIN (SELECT DISTINCT user_id, true AS changed FROM ${report_changes}) c USING (user_id)
