SELECT id, count(*) OVER kind AS peers, (rank() OVER (kind ORDER BY speed) - 1) / peers AS slower,
       cume_dist() OVER (kind ORDER BY speed) AS slower_or_equal
FROM lessons_raw
WHERE speed > 0
WINDOW kind AS (PARTITION BY text_type)
