SELECT user_id, key, median_latency, scored_latency, imputed, p95_latency, miss_part, latency_part,
       rarity_part
FROM ${scored_keys}
