SELECT user_id, key, attempts, errors, miss_rate, avg_latency, last_timestamp FROM ${key_totals}
