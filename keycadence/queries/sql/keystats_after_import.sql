SELECT * EXCLUDE (id), false AS is_new FROM keystats_raw
UNION ALL
SELECT user_id, time_stamp, code_point, key_char, hit_count, miss_count, time_to_type_ms, true
FROM ${flatten_export_histograms} k JOIN ${latest_exports} e USING (export_id, user_id)
WHERE mark IS NULL OR time_stamp > mark
