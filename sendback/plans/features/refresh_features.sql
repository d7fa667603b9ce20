WITH merged_lines AS MATERIALIZED ${merge_line_updates}
SELECT * FROM (
    WITH known_lines AS (SELECT * EXCLUDE (origin) FROM merged_lines)
    SELECT * FROM ${build_features}
)
