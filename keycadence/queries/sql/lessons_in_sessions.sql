SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY instant, id) AS session_no
FROM (SELECT *, coalesce(instant > INTERVAL 30 MINUTES
                         + lag(instant) OVER (PARTITION BY user_id ORDER BY instant, id),
                         true) AS starts
      FROM ${stamped_lessons})
