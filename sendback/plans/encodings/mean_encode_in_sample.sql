WITH scored AS (
    SELECT *, if(level IS NULL, NULL, avg(returned) OVER (PARTITION BY feature, level)) AS score
    FROM ${pooled_levels}
    WHERE known = 1
)
SELECT order_item_id,
       max(score) FILTER (feature = 'item_id') AS ce_item_id,
       max(score) FILTER (feature = 'user_id') AS ce_user_id,
       max(score) FILTER (feature = 'item_color') AS ce_item_color,
       max(score) FILTER (feature = 'item_size') AS ce_item_size,
       max(score) FILTER (feature = 'brand_id') AS ce_brand_id,
       max(score) FILTER (feature = 'user_state') AS ce_user_state
FROM scored
GROUP BY order_item_id
