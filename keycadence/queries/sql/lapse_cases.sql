-- The lapse prediction without its probability.
SELECT user_id, DATE '2024-09-01' - (max(date) FILTER (date < '2024-09-01'))::DATE AS idle_days,
       NOT bool_or(date BETWEEN '2024-09-01' AND '2024-09-28') AS lapsed
FROM ${dated_lessons}
GROUP BY user_id
HAVING idle_days <= 56
