SELECT k.*, layout
FROM keystats_raw k
LEFT JOIN (FROM lessons_raw QUALIFY id = min(id) OVER (PARTITION BY user_id, time_stamp)) l
    USING (user_id, time_stamp)
