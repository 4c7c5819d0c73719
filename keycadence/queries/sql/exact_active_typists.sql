SELECT (try_cast(date AS DATE) + age)::VARCHAR AS date, count(*) FILTER (age = 0) AS lessons,
       count(DISTINCT user_id) FILTER (age = 0) AS typists_1d,
       count(DISTINCT user_id) FILTER (age < 7) AS typists_7d,
       count(DISTINCT user_id) AS typists_30d
FROM (SELECT user_id, date, unnest(range(30))::INTEGER AS age FROM ${dated_lessons})
GROUP BY ALL
HAVING lessons > 0
