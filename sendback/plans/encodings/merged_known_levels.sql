-- The levels of the labelled lines, with those on fewer than ten lines merged.
SELECT * REPLACE (
    if(count(level) OVER (PARTITION BY feature, level) BETWEEN 1 AND 9, 'misc', level) AS level)
FROM ${pooled_levels}
WHERE known = 1
