-- One row per pooled line and category, with the line's level as text.
SELECT known, order_item_id, returned,
       unnest(['item_id', 'user_id', 'item_color', 'item_size',
               'brand_id', 'user_state', 'user_title']) AS feature,
       unnest([item_id::TEXT, user_id::TEXT, item_color, item_size,
               brand_id::TEXT, user_state, user_title]) AS level
FROM ${pooled_lines}
