WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY feature, level) AS n_lines
    FROM ${pooled_levels}
    WHERE known = 1 AND level IS NOT NULL
),
shares AS (
    SELECT feature, threshold, if(n_lines < threshold, 'misc', level) AS merged_level,
           sum(1 - returned) / (SELECT nullif(sum(1 - returned), 0) FROM known_lines) AS a,
           sum(returned) / (SELECT nullif(sum(returned), 0) FROM known_lines) AS b
    FROM (SELECT *, unnest(range(1, 31)) AS threshold FROM counted)
    GROUP BY feature, threshold, merged_level
),
sweep AS (
    SELECT feature, threshold::INT AS threshold, count(merged_level) AS n_levels,
           coalesce(
               sum((a - b) * round(ln(if(a = 0, 0.00001, a) / if(b = 0, 0.00001, b)), 4)), 0
           ) AS iv
    FROM (SELECT feature, unnest(range(1, 31)) AS threshold FROM ${categories})
    LEFT JOIN shares USING (feature, threshold)
    GROUP BY feature, threshold
)
SELECT *, threshold IS NOT DISTINCT FROM
          min(threshold) FILTER (iv < 0.5) OVER (PARTITION BY feature) AS suggested
FROM sweep
