-- Whether time_stamp starts with a real date.
coalesce(
    regexp_full_match(left(time_stamp, 10), '\d{4}-\d\d-\d\d')
    AND try_cast(left(time_stamp, 10) AS DATE) >= DATE '0001-01-01',
    false)
