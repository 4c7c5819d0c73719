SELECT user_id, key, attempts, miss_rate, avg_latency, count(*) OVER same_key AS peers,
       rank() OVER (same_key ORDER BY miss_rate) AS miss_rank,
       rank() OVER (same_key ORDER BY avg_latency) AS latency_rank,
       median(miss_rate) OVER same_key AS peer_miss_rate,
       median(avg_latency) OVER same_key AS peer_latency
FROM ${key_totals}
WHERE attempts >= 200 AND avg_latency IS NOT NULL
WINDOW same_key AS (PARTITION BY key)
