WITH published AS (
    SELECT user_id, 'daily' AS report,
           row_number() OVER (PARTITION BY user_id ORDER BY date NULLS LAST, day NULLS LAST)
               AS row_no,
           * EXCLUDE (user_id, day)
    FROM ${daily_report}
    UNION ALL BY NAME
    SELECT 'key' AS report, row_number() OVER (PARTITION BY user_id ORDER BY key) AS row_no, *
    FROM ${key_report}
    UNION ALL BY NAME
    SELECT 'weak' AS report, weak_rank AS row_no, * EXCLUDE (weak_rank) FROM ${weak_keys_report}
)
SELECT * REPLACE (nullif(last_timestamp, '') AS last_timestamp) FROM published
WHERE user_id IN (SELECT user_id FROM export_files
                  WHERE uploaded_at::DATE = (SELECT max(uploaded_at)::DATE FROM export_files))
