SELECT DISTINCT ON (message_id) * FROM lesson_feed
