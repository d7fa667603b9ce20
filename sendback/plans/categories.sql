-- The names of the seven categories.
SELECT unnest(['item_id', 'user_id', 'item_color', 'item_size',
               'brand_id', 'user_state', 'user_title']) AS feature
