WITH typists AS (
    SELECT key_char AS key, count(DISTINCT user_id) AS typists FROM keystats_raw GROUP BY ALL
), pooled_keystats AS (
    SELECT * REPLACE (0 AS user_id) FROM keystats_raw
), pooled AS (
    WITH keystats_raw AS (FROM pooled_keystats)
    SELECT k.*, w.weak_rank FROM ${key_report} k LEFT JOIN ${weak_keys_report} w USING (key)
)
SELECT pooled.* EXCLUDE (user_id, weak_rank), typists, weak_rank
FROM pooled JOIN typists USING (key)
