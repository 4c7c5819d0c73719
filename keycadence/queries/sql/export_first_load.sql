SELECT user_id, time_stamp, layout, text_type, length, time_ms, errors, speed
FROM ${exported_lessons} l JOIN ${latest_exports} e USING (export_id, user_id)
