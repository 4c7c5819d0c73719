WITH lesson_checks AS (
    SELECT 'lessons_raw' AS table_name, id, user_id,
           time_stamp IS NULL AS null_stamp,
           time_stamp IS NOT NULL AND NOT ${is_well_formed} AS malformed_stamp,
           length IS NULL OR time_ms IS NULL OR errors IS NULL OR speed IS NULL AS missing_number,
           length < 0 OR time_ms < 0 OR errors < 0 OR speed < 0 AS negative_number,
           errors > length AS errors_over_length,
           time_ms > 0 AND abs(speed - 60000 * length::DOUBLE / time_ms) > 1 AS speed_mismatch
    FROM (SELECT 1) LEFT JOIN lessons_raw ON true
), key_checks AS (
    SELECT 'keystats_raw' AS table_name, id, user_id,
           time_stamp IS NULL AS null_stamp,
           time_stamp IS NOT NULL AND NOT ${is_well_formed} AS malformed_stamp,
           hit_count IS NULL OR miss_count IS NULL OR time_to_type_ms IS NULL AS missing_number,
           hit_count < 0 OR miss_count < 0 OR time_to_type_ms < 0 AS negative_number,
           key_char IS NULL OR key_char = '' AS no_key,
           key_char <> '' AND code_point IS NOT NULL
               AND key_char IS DISTINCT FROM ${key_of_code_point} AS key_mismatch
    FROM (SELECT 1) LEFT JOIN keystats_raw ON true
), checks AS (
    FROM lesson_checks UNPIVOT INCLUDE NULLS (
        broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, id, user_id))))
    UNION ALL
    FROM key_checks UNPIVOT INCLUDE NULLS (
        broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, id, user_id))))
)
SELECT table_name, rule, count(id) AS checked_rows, count(id) FILTER (broken) AS bad_rows,
       count(DISTINCT user_id) FILTER (broken) AS typists, min(id) FILTER (broken) AS first_id
FROM checks
GROUP BY ALL
