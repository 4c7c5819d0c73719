-- DuckDB's JSON reader lets NaN, Infinity and trailing commas pass, so they are looked for first.
WITH documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                  regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
              THEN body::JSON END AS document
    FROM export_files
), lessons AS MATERIALIZED (
    SELECT export_id, unnest(json_extract(document, '$[*]')) AS lesson FROM documents
), entries AS MATERIALIZED (
    SELECT export_id, unnest(json_extract(lesson, '$.histogram[*]')) AS entry FROM lessons
), fields(export_id, kind, field) AS (
    SELECT export_id, 'text', unnest(json_extract(lesson, ['timeStamp', 'layout', 'textType']))
    FROM lessons
    UNION ALL
    SELECT export_id, 'integer', unnest(json_extract(lesson, ['length', 'time', 'errors']))
    FROM lessons
    UNION ALL
    SELECT export_id, 'number', json_extract(lesson, 'speed') FROM lessons
    UNION ALL
    SELECT export_id, 'array', json_extract(lesson, 'histogram') FROM lessons
    UNION ALL
    SELECT export_id, 'integer',
           unnest(json_extract(entry, ['hitCount', 'missCount', 'timeToType']))
    FROM entries
), mistyped AS (
    SELECT export_id FROM lessons WHERE json_type(lesson) IS DISTINCT FROM 'OBJECT'
    UNION
    SELECT export_id FROM entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
    UNION
    SELECT export_id FROM fields
    WHERE json_type(field) <> 'NULL' AND NOT CASE kind
        WHEN 'text' THEN json_type(field) = 'VARCHAR'
        WHEN 'array' THEN json_type(field) = 'ARRAY'
        WHEN 'number' THEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE regexp_full_match(field::VARCHAR, '-?\d+')
             AND try_cast(field::VARCHAR AS BIGINT) IS NOT NULL END
)
SELECT export_id, user_id, uploaded_at, document,
       CASE WHEN body IS NULL THEN 'missing'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
            WHEN export_id IN (FROM mistyped) THEN 'mistyped'
            ELSE 'ok' END AS validity
FROM documents
