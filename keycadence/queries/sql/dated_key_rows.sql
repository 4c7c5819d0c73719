SELECT *, left(time_stamp, 10) AS date, key_char AS key
FROM keystats_raw
WHERE key_char <> '' AND ${is_dated}
