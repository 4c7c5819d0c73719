SELECT k.id AS keystat_id, l.id AS lesson_id, user_id, time_stamp, key_char AS key, miss_count,
       time_to_type_ms, layout, text_type, wpm
FROM keystats_raw k JOIN ${stamped_lessons} l USING (user_id, time_stamp)
WHERE miss_count > 0 AND key_char <> ''
