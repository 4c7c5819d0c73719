WITH lessons_raw AS ${messages}, keystats_raw AS ${message_key_rows}
FROM ${day_measures}
