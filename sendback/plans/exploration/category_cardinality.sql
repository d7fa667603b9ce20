SELECT feature, count(known) AS n_levels,
       row_number() OVER (ORDER BY count(known) DESC, feature)::INT AS size_rank
FROM ${categories}
LEFT JOIN (SELECT DISTINCT known, feature, level FROM ${pooled_levels} WHERE known = 1)
    USING (feature)
GROUP BY feature
