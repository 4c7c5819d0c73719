WITH held AS (
    SELECT user_id, time_stamp, key_char, coalesce(bool_or(miss_count > 0), false) AS missed
    FROM keystats_raw WHERE key_char <> '' GROUP BY ALL
)
SELECT a.key_char AS key_a, b.key_char AS key_b, count(*) AS lessons,
       count(*) FILTER (a.missed) AS missed_a, count(*) FILTER (b.missed) AS missed_b,
       count(*) FILTER (a.missed AND b.missed) AS missed_both,
       missed_both * lessons / (missed_a * missed_b) AS lift
FROM held a JOIN held b USING (user_id, time_stamp)
WHERE a.key_char < b.key_char
GROUP BY key_a, key_b
HAVING missed_both >= 5
