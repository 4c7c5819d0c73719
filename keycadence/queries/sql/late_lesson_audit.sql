SELECT user_id, time_stamp, mark, count(DISTINCT export_id) AS exports, count(*) AS copies,
       first(export_id ORDER BY uploaded_at, export_id) AS first_export_id
FROM ${exported_lessons} e
JOIN (SELECT user_id, max(time_stamp) AS mark FROM lessons_raw GROUP BY user_id) m USING (user_id)
ANTI JOIN lessons_raw USING (user_id, time_stamp)
WHERE time_stamp < mark
GROUP BY ALL
