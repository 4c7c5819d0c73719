WITH declared(table_name, row_count, data_type, names) AS (
    VALUES
    ('lessons_raw', (SELECT count(*) FROM lessons_raw), 'bigint', 'user_id length time_ms errors'),
    ('lessons_raw', (SELECT count(*) FROM lessons_raw), 'string', 'time_stamp layout text_type'),
    ('lessons_raw', (SELECT count(*) FROM lessons_raw), 'double', 'speed'),
    ('keystats_raw', (SELECT count(*) FROM keystats_raw), 'bigint',
        'user_id code_point hit_count miss_count time_to_type_ms'),
    ('keystats_raw', (SELECT count(*) FROM keystats_raw), 'string', 'time_stamp key_char'),
    ('daily_metrics', 0, 'bigint', 'user_id total_keystrokes'),
    ('daily_metrics', 0, 'string', 'date'),
    ('daily_metrics', 0, 'double',
        'avg_wpm avg_accuracy error_rate avg_latency ttfe ttke rolling_7d_wpm rolling_30d_wpm'),
    ('key_metrics', 0, 'bigint', 'user_id attempts errors'),
    ('key_metrics', 0, 'string', 'key last_timestamp'),
    ('key_metrics', 0, 'double', 'miss_rate avg_latency')
)
SELECT table_name, unnest(split(names, ' ')) AS column_name, data_type, row_count FROM declared
