SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY weak_score DESC NULLS LAST, key) AS weak_rank,
       * EXCLUDE (user_id)
FROM ${key_report}
WHERE attempts >= 200
QUALIFY weak_rank <= 20
