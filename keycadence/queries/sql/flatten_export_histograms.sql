WITH entries AS MATERIALIZED (
    SELECT export_id, lesson_no, generate_subscripts(histogram, 1) AS entry_no, user_id, time_stamp,
           unnest(histogram) AS entry
    FROM ${exported_lessons}
), coded AS (
    SELECT *, CASE WHEN regexp_full_match(json_extract(entry, 'codePoint')::VARCHAR, '-?\d+')
                   THEN try_cast(entry ->> 'codePoint' AS BIGINT) END AS code_point
    FROM entries
)
SELECT * EXCLUDE (entry), ${key_of_code_point} AS key_char,
       (entry ->> 'hitCount')::BIGINT AS hit_count,
       (entry ->> 'missCount')::BIGINT AS miss_count,
       (entry ->> 'timeToType')::BIGINT AS time_to_type_ms
FROM coded
