WITH merged AS ${merged_known_levels},
shares AS (
    SELECT feature, level,
           sum(1 - returned) / (SELECT nullif(sum(1 - returned), 0) FROM known_lines) AS a,
           sum(returned) / (SELECT nullif(sum(returned), 0) FROM known_lines) AS b
    FROM merged
    GROUP BY feature, level
),
lines AS (SELECT * FROM merged UNION ALL SELECT * FROM ${pooled_levels} WHERE known = 0),
scored AS (
    SELECT *, CASE WHEN level IS NOT NULL OR known = 0 THEN
                  coalesce(round(ln(if(a = 0, 0.01, a) / if(b = 0, 0.01, b)), 4), 0)
              END AS score
    FROM lines LEFT JOIN shares USING (feature, level)
)
SELECT known, order_item_id,
       max(score) FILTER (feature = 'item_id') AS woe_item_id,
       max(score) FILTER (feature = 'user_id') AS woe_user_id,
       max(score) FILTER (feature = 'item_color') AS woe_item_color,
       max(score) FILTER (feature = 'item_size') AS woe_item_size,
       max(score) FILTER (feature = 'brand_id') AS woe_brand_id,
       max(score) FILTER (feature = 'user_state') AS woe_user_state
FROM scored
GROUP BY known, order_item_id
