WITH offered AS (
    SELECT export_id, count(*) AS n, count(*) - count(time_stamp) AS unstamped
    FROM ${exported_lessons} GROUP BY export_id
), lessons AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (is_new) AS added, max(time_stamp) AS new_mark
    FROM ${lessons_after_import} GROUP BY user_id
), keys AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (is_new) AS added
    FROM ${keystats_after_import} GROUP BY user_id
)
SELECT user_id, export_id, mark,
       CASE WHEN validity <> 'ok' THEN 'rejected' WHEN lessons.added > 0 THEN 'imported'
            ELSE 'unchanged' END AS status,
       coalesce(offered.n, 0) AS total_lessons,
       coalesce(lessons.added, 0) AS new_lessons,
       coalesce(keys.added, 0) AS new_key_rows,
       if(mark IS NULL, 0, coalesce(unstamped, 0)) AS skipped_lessons,
       coalesce(lessons.n, 0) AS stored_lessons,
       coalesce(keys.n, 0) AS stored_key_rows,
       new_mark
FROM ${latest_exports} e
JOIN ${export_validity} v USING (export_id, user_id)
LEFT JOIN offered USING (export_id)
LEFT JOIN lessons USING (user_id)
LEFT JOIN keys USING (user_id)
