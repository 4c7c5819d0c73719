WITH loaded AS (WITH stamp_counts AS ${lesson_key_reconciliation} FROM ${raw_table_totals}),
     merged AS (WITH stamp_counts AS ${late_lesson_merge} FROM ${raw_table_totals})
SELECT 'loaded' AS stage, * FROM loaded
UNION ALL SELECT 'merged', * FROM merged
UNION ALL SELECT 'compacted', * FROM merged
