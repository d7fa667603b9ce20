WITH merged AS (
    SELECT *, CASE WHEN level IS NULL THEN 'nan'
                   WHEN count(*) OVER (PARTITION BY feature, level) < 10 THEN 'misc'
                   ELSE level END AS merged_level
    FROM ${pooled_levels}
)
SELECT known, order_item_id,
       max(merged_level) FILTER (feature = 'item_id') AS item_id,
       max(merged_level) FILTER (feature = 'user_id') AS user_id,
       max(merged_level) FILTER (feature = 'item_color') AS item_color,
       max(merged_level) FILTER (feature = 'item_size') AS item_size,
       max(merged_level) FILTER (feature = 'brand_id') AS brand_id,
       max(merged_level) FILTER (feature = 'user_state') AS user_state
FROM merged
GROUP BY known, order_item_id
