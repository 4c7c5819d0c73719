WITH typists AS (
    SELECT user_id, max(time_stamp) AS mark,
           max(time_stamp) FILTER (${is_well_formed} AND time_stamp < '2024-10-01') AS sound_mark,
           count(*) AS lessons, count(*) - count(time_stamp) AS unstamped
    FROM lessons_raw GROUP BY user_id
)
SELECT user_id, mark, sound_mark,
       CASE WHEN mark IS NULL THEN 'none' WHEN NOT ${is_well_formed} THEN 'malformed'
            WHEN mark >= '2024-10-01' THEN 'future' ELSE 'ok' END AS state,
       lessons, unstamped
FROM (SELECT *, mark AS time_stamp FROM typists)
