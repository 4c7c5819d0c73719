-- Each layout is scored as if it were a typist.
WITH by_layout AS (
    SELECT * REPLACE (layout AS user_id) FROM ${key_rows_with_layout} WHERE layout IS NOT NULL
)
SELECT user_id AS layout, key, weak_rank, attempts, errors, avg_latency, miss_rate, weak_score
FROM (WITH keystats_raw AS (FROM by_layout) FROM ${weak_keys_report})
