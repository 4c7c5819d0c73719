-- The lessons of all valid exports.
WITH lessons AS MATERIALIZED (
    SELECT export_id, user_id, uploaded_at, unnest(elements) AS lesson,
           generate_subscripts(elements, 1) AS lesson_no
    FROM (SELECT *, json_extract(document, '$[*]') AS elements
          FROM ${export_validity} WHERE validity = 'ok')
)
SELECT export_id, user_id, uploaded_at, lesson_no,
       lesson ->> 'timeStamp' AS time_stamp,
       lesson ->> 'layout' AS layout,
       lesson ->> 'textType' AS text_type,
       (lesson ->> 'length')::BIGINT AS length,
       (lesson ->> 'time')::BIGINT AS time_ms,
       (lesson ->> 'errors')::BIGINT AS errors,
       (lesson ->> 'speed')::DOUBLE AS speed,
       json_extract(lesson, '$.histogram[*]') AS histogram
FROM lessons
