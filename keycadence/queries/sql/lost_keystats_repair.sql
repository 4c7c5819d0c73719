WITH gaps AS (
    SELECT user_id, time_stamp FROM lessons_raw WHERE time_stamp IS NOT NULL
    EXCEPT SELECT user_id, time_stamp FROM keystats_raw
), offers AS (
    SELECT user_id, time_stamp, export_id, uploaded_at, lesson_no, count(*) AS entries,
           sum(hit_count) AS hits
    FROM ${flatten_export_histograms} k JOIN export_files USING (export_id, user_id)
    GROUP BY ALL
)
SELECT user_id, time_stamp, export_id, coalesce(entries, 0) AS restored_rows,
       coalesce(hits, 0)::BIGINT AS restored_hits
FROM gaps LEFT JOIN offers USING (user_id, time_stamp)
QUALIFY row_number() OVER (PARTITION BY user_id, time_stamp
                           ORDER BY uploaded_at DESC, export_id DESC, lesson_no) = 1
