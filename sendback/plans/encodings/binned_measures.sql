-- One row per labelled line and measure that is binned.
SELECT order_item_id, returned, unnest(['item_price', 'clt', 'delivery_days']) AS measure,
       unnest([item_price, order_date - user_reg_date + 1, delivery_date - order_date]) AS x
FROM known_lines
