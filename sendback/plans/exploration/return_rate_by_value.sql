WITH levels AS (
    SELECT returned, unnest(['delivery_date', 'user_dob', 'delivery_days']) AS attribute,
           unnest([delivery_date::TEXT, user_dob::TEXT,
                   (delivery_date - order_date)::TEXT]) AS level
    FROM known_lines
)
SELECT attribute,
       row_number() OVER (
           PARTITION BY attribute ORDER BY count(*) DESC, level NULLS LAST
       )::INT AS freq_rank,
       level, count(*) AS n_lines, avg(returned) AS return_rate
FROM levels
WHERE level IS NOT NULL OR attribute = 'delivery_days'
GROUP BY attribute, level
