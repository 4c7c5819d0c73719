SELECT e.export_id, e.user_id, validity AS status,
       if(validity = 'ok', count(lesson_no), NULL) AS lessons,
       if(validity = 'ok', coalesce(sum(len(histogram)), 0), NULL)::BIGINT AS entries,
       max(time_stamp) AS last_stamp
FROM ${export_validity} e LEFT JOIN ${exported_lessons} l USING (export_id)
GROUP BY e.export_id, e.user_id, validity
