-- Each typist's latest export, with the typist's mark.
SELECT export_id, user_id,
       (SELECT max(time_stamp) FROM lessons_raw l WHERE l.user_id = e.user_id) AS mark
FROM export_files e
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, export_id DESC) = 1
