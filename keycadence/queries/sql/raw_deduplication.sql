SELECT 'lessons_raw' AS table_name, id, user_id, min(id) OVER (
           PARTITION BY user_id, time_stamp, layout, text_type, length, time_ms, errors, speed
       ) AS kept_id
FROM lessons_raw QUALIFY id <> kept_id
UNION ALL
SELECT 'keystats_raw', id, user_id, min(id) OVER (
           PARTITION BY user_id, time_stamp, code_point, key_char, hit_count, miss_count,
                        time_to_type_ms
       ) AS kept_id
FROM keystats_raw QUALIFY id <> kept_id
