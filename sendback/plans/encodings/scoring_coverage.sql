WITH counted AS (
    SELECT *, sum(known) OVER (PARTITION BY feature, level) AS seen FROM ${pooled_levels}
    QUALIFY known = 0
)
SELECT feature,
       count(known) FILTER (level IS NULL) AS n_null,
       count(level) FILTER (seen = 0) AS n_unseen,
       count(level) FILTER (seen BETWEEN 1 AND 9) AS n_rare,
       count(level) FILTER (seen >= 10) AS n_covered,
       n_covered / nullif(count(known), 0) AS covered_share
FROM ${categories} LEFT JOIN counted USING (feature)
WHERE feature <> 'user_title'
GROUP BY feature
