-- The miss rate of a group of key rows.
CASE WHEN sum(hit_count + miss_count) > 0 THEN sum(miss_count) / sum(hit_count + miss_count)
     ELSE 0 END
