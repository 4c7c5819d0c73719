WITH histograms AS (
    SELECT user_id, time_stamp,
           list(struct_pack(code_point, hit_count, miss_count, time_to_type_ms) ORDER BY id)
               AS entries
    FROM keystats_raw GROUP BY ALL
)
SELECT user_id, left(time_stamp, 7) AS month,
       time_stamp, layout, text_type, length, time_ms, errors,
       speed, coalesce(entries, []) AS histogram
FROM ${stamped_lessons} l LEFT JOIN histograms USING (user_id, time_stamp)
QUALIFY id = min(id) OVER (PARTITION BY user_id, time_stamp)
