WITH judged AS (
    SELECT *, max(time_stamp) FILTER (usable) OVER (
                  PARTITION BY user_id ORDER BY received_at, message_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
           row_number() OVER (PARTITION BY user_id, time_stamp
                              ORDER BY received_at, message_id) AS copy
    FROM (SELECT *, ${is_well_formed} AS usable FROM ${messages})
)
SELECT message_id, user_id, time_stamp, mark,
       CASE WHEN NOT usable THEN 'unusable' WHEN copy > 1 THEN 'repeat'
            WHEN time_stamp < mark THEN 'late' ELSE 'new' END AS verdict
FROM judged
