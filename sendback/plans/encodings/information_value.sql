WITH totals AS (
    SELECT feature, coalesce(sum((a - b) * woe), 0) AS iv
    FROM ${categories} LEFT JOIN ${level_evidence} USING (feature)
    GROUP BY feature
)
SELECT feature, iv,
       CASE WHEN iv < 0.02 THEN 'useless' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium'
            WHEN iv < 0.5 THEN 'strong' ELSE 'suspicious' END AS strength,
       row_number() OVER (ORDER BY round(iv, 12) DESC, feature)::INT AS iv_rank
FROM totals
