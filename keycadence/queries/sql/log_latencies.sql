SELECT user_id, key_char AS key, ln(avg(time_to_type_ms)) AS y
FROM keystats_raw
WHERE time_to_type_ms > 0 AND key_char <> ''
GROUP BY ALL
