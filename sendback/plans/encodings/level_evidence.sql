-- Counts, class shares and weight of evidence of every level of the labelled lines.
SELECT *, coalesce(round(ln(if(a = 0, 0.00001, a) / if(b = 0, 0.00001, b)), 4), 0) AS woe
FROM (
    SELECT feature, level, count(*) AS n_lines, sum(returned)::BIGINT AS n_returned,
           sum(1 - returned) / (SELECT nullif(sum(1 - returned), 0) FROM known_lines) AS a,
           sum(returned) / (SELECT nullif(sum(returned), 0) FROM known_lines) AS b
    FROM ${pooled_levels}
    WHERE known = 1 AND level IS NOT NULL
    GROUP BY feature, level
)
