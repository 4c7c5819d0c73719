WITH marked AS (
    SELECT export_id, user_id, status AS validity, greatest(
               (SELECT max(time_stamp) FROM lessons_raw l WHERE l.user_id = e.user_id),
               max(last_stamp) OVER (PARTITION BY user_id ORDER BY uploaded_at, export_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM export_files e JOIN ${validate_exports} v USING (export_id, user_id)
), added AS (
    SELECT export_id, count(*) AS lessons, sum(len(histogram)) AS key_rows
    FROM ${exported_lessons} l JOIN marked USING (export_id)
    WHERE mark IS NULL OR time_stamp > mark
    GROUP BY export_id
)
SELECT export_id, user_id, mark,
       CASE WHEN validity <> 'ok' THEN 'rejected' WHEN lessons > 0 THEN 'imported'
            ELSE 'unchanged' END AS status,
       coalesce(lessons, 0) AS new_lessons, coalesce(key_rows, 0)::BIGINT AS new_key_rows
FROM marked LEFT JOIN added USING (export_id)
