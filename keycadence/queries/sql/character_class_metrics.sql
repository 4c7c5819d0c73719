WITH classes AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(key_char, '\p{Ll}') THEN 'lower'
                WHEN regexp_full_match(key_char, '\p{Lu}') THEN 'upper'
                WHEN regexp_full_match(key_char, '\p{Nd}') THEN 'digit'
                WHEN regexp_full_match(key_char, '[\p{P}\p{S}]') THEN 'symbol'
                WHEN regexp_full_match(key_char, '[\p{Z}\t\n\r]') THEN 'space'
                ELSE 'other' END AS class,
           sum(hit_count + miss_count)::BIGINT AS attempts, ${miss_rate} AS miss_rate
    FROM keystats_raw WHERE key_char <> '' GROUP BY ALL
)
SELECT coalesce(COLUMNS(*), 0)
FROM classes PIVOT (max(attempts) AS attempts, max(miss_rate) AS miss_rate
                    FOR class IN ('lower', 'upper', 'digit', 'symbol', 'space', 'other'))
