-- Each month of a typist is scored as if it were a typist of its own.
WITH key_rows AS ${dated_key_rows}, months AS (
    SELECT user_id, left(date, 7) AS month,
           row_number() OVER (PARTITION BY user_id ORDER BY left(date, 7)) AS month_no
    FROM key_rows GROUP BY user_id, left(date, 7)
), snapshots AS (
    SELECT struct_pack(typist := m.user_id, month, month_no) AS user_id, k.* EXCLUDE (user_id)
    FROM months m JOIN key_rows k ON k.user_id = m.user_id AND left(k.date, 7) <= m.month
), lists AS (
    WITH keystats_raw AS (FROM snapshots)
    SELECT unnest(user_id), key, weak_rank, attempts, weak_score FROM ${weak_keys_report}
)
SELECT l.typist AS user_id, l.month, l.key, l.weak_rank, l.attempts, l.weak_score,
       b.weak_rank AS previous_rank
FROM lists l
LEFT JOIN lists b ON b.typist = l.typist AND b.key = l.key AND b.month_no + 1 = l.month_no
