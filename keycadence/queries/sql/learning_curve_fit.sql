WITH fits AS (
    SELECT user_id, count(*) AS lessons, count(DISTINCT speed) > 1 AS varies,
           regr_slope(ln(wpm), ln(lesson_no)) AS slope,
           regr_intercept(ln(wpm), ln(lesson_no)) AS intercept,
           corr(ln(wpm), ln(lesson_no)) AS correlation
    FROM ${numbered_lessons} GROUP BY user_id HAVING lessons >= 10
)
SELECT user_id, lessons, if(varies, slope, 0) AS exponent, exp(intercept) AS start_wpm,
       start_wpm * pow(lessons, exponent) AS current_wpm,
       start_wpm * pow(2 * lessons, exponent) AS projected_wpm,
       if(varies, correlation * correlation, NULL) AS r_squared
FROM fits
