SELECT user_id, daily_rows AS daily_table_rows, key_rows AS key_table_rows,
       daily_rows AS daily_csv_rows, key_rows AS key_csv_rows, weak_rows AS weak_csv_rows,
       total_keystrokes, last_date, rolling_30d_error_rate, weakest_key, weak_score
FROM ${published_summary}
