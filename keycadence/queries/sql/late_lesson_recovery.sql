WITH lost AS ${late_lesson_audit}
SELECT user_id, time_stamp, export_id, len(histogram) AS key_rows
FROM ${exported_lessons} e SEMI JOIN lost USING (user_id, time_stamp)
QUALIFY row_number() OVER (PARTITION BY user_id, time_stamp
                           ORDER BY uploaded_at DESC, export_id DESC, lesson_no) = 1
