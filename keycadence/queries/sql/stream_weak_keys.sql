WITH keystats_raw AS ${message_key_rows}
SELECT user_id, key, weak_rank, attempts, errors, avg_latency, miss_rate, weak_score
FROM ${weak_keys_report}
