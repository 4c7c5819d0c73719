WITH RECURSIVE held AS MATERIALIZED (
    FROM ${stamped_lessons} WHERE length > 0
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS partner
    FROM held a JOIN held b USING (time_stamp, length, time_ms) WHERE a.user_id <> b.user_id
), reached AS (
    SELECT DISTINCT user_id, user_id AS member FROM lessons_raw
    UNION
    SELECT reached.user_id, partner FROM reached JOIN links ON links.user_id = reached.member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.user_id = reached.user_id) AS direct_links
FROM reached
GROUP BY user_id
