SELECT ['both', 'layout', 'text_type', 'total'][grouping(layout, text_type) + 1] AS level,
       layout, text_type, count(*) AS lessons, count(DISTINCT user_id) AS typists,
       coalesce(sum(length), 0)::BIGINT AS total_chars, avg(speed / 5) AS avg_wpm,
       ${error_rate} AS error_rate
FROM (SELECT * REPLACE (nullif(lower(trim(layout, ' ')), '') AS layout,
                        nullif(lower(trim(text_type, ' ')), '') AS text_type)
      FROM lessons_raw)
GROUP BY CUBE (layout, text_type)
HAVING count(*) > 0
