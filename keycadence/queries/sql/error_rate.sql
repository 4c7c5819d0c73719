-- The error rate of a group of lessons.
CASE WHEN sum(length) > 0 THEN coalesce(sum(errors), 0) / sum(length) END
