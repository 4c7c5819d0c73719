WITH typists AS (
    SELECT user_id, max(left(time_stamp, 10)) FILTER (${is_dated}) AS last_date,
           coalesce(last_date < '2024-04-01', false) AS purged,
           count(*) FILTER (is_lesson) AS lessons, count(*) FILTER (NOT is_lesson) AS entries
    FROM (SELECT user_id, time_stamp, true AS is_lesson FROM lessons_raw
          UNION ALL SELECT user_id, time_stamp, false FROM keystats_raw)
    GROUP BY user_id
)
SELECT user_id, typists.last_date, purged,
       if(purged, lessons, 0) AS removed_lessons, if(purged, entries, 0) AS removed_key_rows,
       if(purged, 0, lessons) AS lesson_rows, if(purged, 0, entries) AS key_rows,
       if(purged, 0, p.daily_rows) AS daily_table_rows, if(purged, 0, p.key_rows) AS key_table_rows,
       if(purged, 0, p.daily_rows) AS daily_csv_rows, if(purged, 0, p.key_rows) AS key_csv_rows,
       if(purged, 0, p.weak_rows) AS weak_csv_rows
FROM typists JOIN ${published_summary} p USING (user_id)
