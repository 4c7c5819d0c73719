WITH windowed AS (
    SELECT *, ${is_well_formed} AS usable,
           time_bucket(INTERVAL 15 MINUTES, received_at)
               - to_minutes(unnest([0, 15, 30, 45])) AS start
    FROM ${messages}
)
SELECT strftime(start, '%Y-%m-%d %H:%M') AS window_start, count(*) AS messages,
       count(DISTINCT user_id) AS typists, avg(speed / 5) AS avg_wpm,
       count(*) FILTER (NOT usable) AS bad_stamps,
       count(*) FILTER (usable AND received_at - INTERVAL 60 MINUTES
                                   > try_cast(left(time_stamp, 23) AS TIMESTAMP)) AS late_messages
FROM windowed
GROUP BY start
