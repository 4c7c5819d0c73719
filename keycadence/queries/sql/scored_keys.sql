WITH filled AS (
    SELECT *, median(avg_latency) OVER (PARTITION BY user_id) AS median_latency,
           coalesce(avg_latency, median_latency) AS scored_latency
    FROM ${key_totals}
), scaled AS (
    SELECT *, quantile_cont(scored_latency, 0.95) OVER (PARTITION BY user_id) AS p95_latency,
           scored_latency / if(p95_latency > 0, p95_latency, 1) AS slowness
    FROM filled
)
SELECT *, avg_latency IS NULL AS imputed,
       0.6::DOUBLE * least(greatest(miss_rate, 0), 1) AS miss_part,
       if(slowness IS NULL, NULL, 0.3::DOUBLE * least(greatest(slowness, 0), 1)) AS latency_part,
       if(attempts >= 200, 0, 0.1)::DOUBLE AS rarity_part,
       miss_part + latency_part + rarity_part AS weak_score
FROM scaled
