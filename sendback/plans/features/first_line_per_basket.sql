SELECT user_id, order_date, known, order_item_id, item_price, user_state, user_reg_date,
       count(*) OVER (PARTITION BY user_id, order_date) AS n_lines
FROM ${pooled_lines}
QUALIFY row_number() OVER (PARTITION BY user_id, order_date ORDER BY known DESC, order_item_id) = 1
