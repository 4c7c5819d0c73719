SELECT * EXCLUDE (id), false AS is_new FROM lessons_raw
UNION ALL
SELECT user_id, time_stamp, layout, text_type, length, time_ms, errors, speed, true
FROM ${exported_lessons} l JOIN ${latest_exports} e USING (export_id, user_id)
WHERE mark IS NULL OR time_stamp > mark
