-- The rows of all three reports, each with its exact values as text and its doubles as a list.
SELECT user_id, 'daily' AS report, day AS row_key,
       json_array(date, num_lessons, total_chars, total_errors, total_keystrokes) AS exact,
       [avg_wpm, avg_latency, ttfe, error_rate, avg_accuracy, rolling_7d_wpm, rolling_30d_wpm,
        rolling_7d_error_rate, rolling_30d_error_rate, rolling_7d_latency] AS doubles
FROM ${daily_report}
UNION ALL
SELECT user_id, 'key', key, json_array(attempts, errors, last_timestamp, ttke),
       [avg_latency, miss_rate, weak_score]
FROM ${key_report}
UNION ALL
SELECT user_id, 'weak', key, json_array(weak_rank, attempts, errors, last_timestamp, ttke),
       [avg_latency, miss_rate, weak_score]
FROM ${weak_keys_report}
