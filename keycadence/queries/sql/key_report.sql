SELECT user_id, key, attempts, errors, avg_latency, last_timestamp, ttke, miss_rate, weak_score
FROM ${scored_keys}
