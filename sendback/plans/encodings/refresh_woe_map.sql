WITH merged_lines AS MATERIALIZED ${merge_line_updates},
new_map AS (
    WITH known_lines AS (SELECT * EXCLUDE (origin) FROM merged_lines)
    SELECT * FROM ${woe_map}
),
old_map AS (SELECT feature, level, woe AS old_woe FROM ${woe_map})
SELECT feature, level, coalesce(n_lines, 0) AS n_lines, coalesce(n_returned, 0) AS n_returned,
       woe, old_woe
FROM new_map FULL JOIN old_map USING (feature, level)
