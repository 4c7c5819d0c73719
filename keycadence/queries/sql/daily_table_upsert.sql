WITH added AS ${unseen_messages}, all_lessons AS (
    FROM lessons_raw UNION ALL BY NAME FROM added
), all_keystats AS (
    FROM keystats_raw
    UNION ALL BY NAME FROM ${message_key_rows} k SEMI JOIN added USING (message_id)
), actions AS (
    SELECT DISTINCT a.user_id, left(time_stamp, 10) AS day,
           if(o.user_id IS NULL, 'inserted', 'updated') AS action
    FROM added a
    LEFT JOIN ${day_measures} o ON o.user_id = a.user_id AND o.day = left(time_stamp, 10)
)
SELECT n.user_id, n.day, coalesce(action, 'carried') AS action, n.* EXCLUDE (user_id, day)
FROM (WITH lessons_raw AS (FROM all_lessons), keystats_raw AS (FROM all_keystats)
      FROM ${daily_report}) n
LEFT JOIN actions a ON a.user_id = n.user_id AND a.day = n.day
