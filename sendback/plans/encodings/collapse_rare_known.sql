SELECT order_item_id,
       max(level) FILTER (feature = 'item_id') AS item_id,
       max(level) FILTER (feature = 'user_id') AS user_id,
       max(level) FILTER (feature = 'item_color') AS item_color,
       max(level) FILTER (feature = 'item_size') AS item_size,
       max(level) FILTER (feature = 'brand_id') AS brand_id,
       max(level) FILTER (feature = 'user_state') AS user_state
FROM ${merged_known_levels}
GROUP BY order_item_id
