SELECT user_id, date, total_keystrokes, avg_wpm, avg_accuracy, error_rate, avg_latency, ttfe,
       NULL::DOUBLE AS ttke, rolling_7d_wpm, rolling_30d_wpm
FROM ${daily_report}
