SELECT user_id, count(*) AS lessons, count(DISTINCT instant::DATE) AS active_days,
       left(min(time_stamp), 10) AS first_date, left(max(time_stamp), 10) AS last_date,
       sum(time_ms)::BIGINT AS practice_ms, avg(wpm) AS avg_wpm, median(wpm) AS median_wpm,
       1 - ${error_rate} AS accuracy,
       list_avg((list(wpm ORDER BY time_stamp, id) FILTER (wpm IS NOT NULL))[:10]) AS start_wpm,
       list_avg((list(wpm ORDER BY time_stamp DESC, id DESC) FILTER (wpm IS NOT NULL))[:10])
           AS current_wpm
FROM ${stamped_lessons}
GROUP BY user_id
