WITH old_lists AS ${weak_keys_report}, all_keystats AS (
    FROM keystats_raw
    UNION ALL BY NAME
    SELECT k.* FROM ${flatten_export_histograms} k JOIN ${stream_export_import} e USING (export_id)
    WHERE mark IS NULL OR time_stamp > mark
)
SELECT n.user_id, n.weak_rank, o.weak_rank AS previous_rank, n.* EXCLUDE (user_id, weak_rank)
FROM (WITH keystats_raw AS (FROM all_keystats) FROM ${weak_keys_report}) n
LEFT JOIN old_lists o ON o.user_id = n.user_id AND o.key = n.key
