WITH usual AS (
    SELECT user_id, key, weak_rank, attempts, weak_score, false AS kept FROM ${weak_keys_report}
), lenient AS (
    SELECT user_id, key,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY weak_score DESC NULLS LAST, key) AS place,
           attempts, weak_score, true
    FROM ${key_report} WHERE attempts >= 50 QUALIFY place <= 10
)
FROM usual UNION ALL FROM lenient WHERE user_id NOT IN (SELECT user_id FROM usual)
