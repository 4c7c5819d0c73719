WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT user_id, key FROM ${weak_keys_report} WHERE weak_rank <= 5
), subsets AS (
    SELECT user_id, [key] AS key_set FROM baskets
    UNION ALL
    SELECT s.user_id, list_append(key_set, key)
    FROM subsets s JOIN baskets b ON b.user_id = s.user_id AND b.key > s.key_set[-1]
), everybody AS (
    SELECT count(DISTINCT user_id) FROM baskets
)
SELECT key_set, len(key_set) AS set_size, count(*) AS typists,
       count(*) / (FROM everybody) AS support
FROM subsets
GROUP BY key_set
HAVING count(*) >= 2 AND count(*) * 100 >= (FROM everybody)
