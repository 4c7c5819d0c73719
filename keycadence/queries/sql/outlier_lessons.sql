WITH lessons AS (
    SELECT id, user_id, time_stamp, speed / 5 AS wpm FROM lessons_raw WHERE speed IS NOT NULL
), typists AS (
    SELECT user_id, median(wpm) AS median_wpm, mad(wpm) AS mad_wpm
    FROM lessons GROUP BY user_id HAVING count(*) >= 10 AND mad_wpm > 0
)
SELECT *, 0.6745 * (wpm - median_wpm) / mad_wpm AS score, if(score > 0, 'fast', 'slow') AS kind
FROM lessons JOIN typists USING (user_id)
WHERE abs(score) > 3.5
