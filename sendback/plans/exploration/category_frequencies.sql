SELECT feature, level, count(*) FILTER (known = 1) AS n_known,
       count(*) FILTER (known = 0) AS n_unknown, count(*) AS n_lines,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level) AS freq_rank
FROM ${pooled_levels}
WHERE level IS NOT NULL
GROUP BY feature, level
