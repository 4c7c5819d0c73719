SELECT * REPLACE (nullif(last_timestamp, '') AS last_timestamp) FROM ${key_report}
