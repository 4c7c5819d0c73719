WITH lessons AS (
    SELECT * REPLACE (lower(trim(layout, ' ')) AS layout)
    FROM ${stamped_lessons} WHERE trim(layout, ' ') <> ''
), switches AS (
    SELECT *, layout IS DISTINCT FROM
              lag(layout) OVER (PARTITION BY user_id ORDER BY time_stamp, id) AS switched
    FROM lessons
), numbered AS (
    SELECT *, count(*) FILTER (switched)
              OVER (PARTITION BY user_id ORDER BY time_stamp, id) AS spell_no
    FROM switches
), spells AS (
    SELECT user_id, spell_no, layout, min(time_stamp) AS valid_from, count(*) AS lessons,
           list_avg(list(wpm ORDER BY time_stamp, id)[:5]) AS head,
           list_avg(list(wpm ORDER BY time_stamp DESC, id DESC)[:5]) AS tail
    FROM numbered GROUP BY ALL
)
SELECT user_id, spell_no, layout, valid_from, lead(valid_from) OVER typist AS valid_to, lessons,
       lag(layout) OVER typist AS previous_layout, lag(tail) OVER typist AS wpm_before,
       head AS wpm_after
FROM spells
WINDOW typist AS (PARTITION BY user_id ORDER BY spell_no)
