SELECT row_number() OVER (ORDER BY order_date, known DESC, order_item_id) AS line_rank,
       user_id, known, order_item_id, order_date, item_id, item_price, returned,
       count(DISTINCT order_date) OVER () AS n_order_dates
FROM ${pooled_lines}
WHERE user_id = (
    SELECT user_id FROM known_lines WHERE delivery_date IS NOT NULL
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
