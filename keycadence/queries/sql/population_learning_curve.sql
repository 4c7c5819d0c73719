WITH lessons AS (
    SELECT user_id, wpm,
           sum(time_ms) OVER (PARTITION BY user_id ORDER BY lesson_no) - time_ms AS practised
    FROM ${numbered_lessons} WHERE time_ms > 0
), means AS (
    SELECT user_id, (practised // 3600000)::BIGINT AS practice_hour, avg(wpm) AS wpm
    FROM lessons GROUP BY ALL
)
SELECT practice_hour, count(*) AS typists, quantile_cont(wpm, 0.25) AS p25_wpm,
       quantile_cont(wpm, 0.5) AS p50_wpm, quantile_cont(wpm, 0.75) AS p75_wpm
FROM means
GROUP BY practice_hour
