-- The first message of each stamp that its typist has not stored.
SELECT * FROM ${messages} m ANTI JOIN lessons_raw USING (user_id, time_stamp)
WHERE time_stamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, time_stamp ORDER BY received_at, message_id) = 1
