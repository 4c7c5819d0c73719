WITH all_lessons AS ${lessons_after_import}, all_keystats AS ${keystats_after_import}
SELECT coalesce(o.user_id, n.user_id) AS user_id, coalesce(o.report, n.report) AS report,
       coalesce(o.row_key, n.row_key) AS row_key,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM ${report_rows} o
FULL JOIN (WITH lessons_raw AS (FROM all_lessons), keystats_raw AS (FROM all_keystats)
           FROM ${report_rows}) n
    ON o.user_id = n.user_id AND o.report = n.report AND o.row_key IS NOT DISTINCT FROM n.row_key
WHERE o.exact IS DISTINCT FROM n.exact
   OR list_bool_or([coalesce(abs(pair[1] - pair[2]) > 1e-9, pair[1] IS DISTINCT FROM pair[2])
                    FOR pair IN list_zip(o.doubles, n.doubles)])
