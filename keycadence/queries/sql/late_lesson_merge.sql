WITH winners AS (
    SELECT * FROM ${messages} WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, time_stamp
                               ORDER BY received_at DESC, message_id DESC) = 1
), stored AS ${lesson_key_reconciliation}
SELECT user_id, time_stamp, 'kept' AS action, NULL::BIGINT AS message_id, lesson_rows, key_rows,
       errors, misses
FROM stored ANTI JOIN winners USING (user_id, time_stamp)
UNION ALL
SELECT user_id, time_stamp, if(lesson_rows > 0, 'replaced', 'inserted'), message_id, 1,
       coalesce(len(histogram), 0), coalesce(winners.errors, 0),
       coalesce(list_sum([entry.miss_count FOR entry IN histogram]), 0)::BIGINT
FROM winners LEFT JOIN stored USING (user_id, time_stamp)
