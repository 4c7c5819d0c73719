SELECT user_id, key_char AS letter, ln(median(time_to_type_ms)) AS level
FROM keystats_raw
WHERE time_to_type_ms > 0 AND regexp_full_match(key_char, '[a-z]')
GROUP BY ALL
