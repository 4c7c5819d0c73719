WITH raw AS (
    SELECT *, unnest(['week', 'month', 'year']) AS grain
    FROM (SELECT *, true AS is_lesson FROM lessons_raw UNION ALL BY NAME FROM keystats_raw)
    WHERE ${is_dated}
), periods AS (
    SELECT user_id, grain, date_trunc(grain, try_cast(left(time_stamp, 10) AS DATE))::DATE AS start,
           count(is_lesson) AS num_lessons,
           count(DISTINCT left(time_stamp, 10)) FILTER (is_lesson) AS active_days,
           avg(speed / 5) AS avg_wpm, ${error_rate} AS error_rate,
           coalesce(sum(hit_count + miss_count), 0)::BIGINT AS total_keystrokes,
           avg(time_to_type_ms) AS avg_latency
    FROM raw GROUP BY ALL
)
SELECT p.user_id, p.grain, p.start::VARCHAR AS period_start, p.* EXCLUDE (user_id, grain, start),
       b.avg_wpm AS previous_wpm
FROM periods p
LEFT JOIN periods b ON b.user_id = p.user_id AND b.grain = p.grain
    AND b.start + ('1 ' || b.grain)::INTERVAL = p.start
