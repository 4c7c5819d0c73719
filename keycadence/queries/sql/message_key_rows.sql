SELECT *, ${key_of_code_point} AS key_char
FROM (SELECT message_id, user_id, time_stamp, unnest(histogram, recursive := true) FROM ${messages})
