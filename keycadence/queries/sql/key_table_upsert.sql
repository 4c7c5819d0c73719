WITH added AS (
    FROM ${message_key_rows} k SEMI JOIN ${unseen_messages} m USING (message_id)
), all_keystats AS (
    FROM keystats_raw UNION ALL BY NAME FROM added
), actions AS (
    SELECT DISTINCT a.user_id, key_char AS key, if(o.key IS NULL, 'inserted', 'updated') AS action
    FROM added a LEFT JOIN ${key_totals} o ON o.user_id = a.user_id AND o.key = key_char
)
SELECT n.user_id, coalesce(action, 'carried') AS action, n.* EXCLUDE (user_id)
FROM (WITH keystats_raw AS (FROM all_keystats) FROM ${key_report}) n
LEFT JOIN actions a ON a.user_id = n.user_id AND a.key = n.key
