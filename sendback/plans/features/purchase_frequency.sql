WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY order_date)::INT AS basket_no,
           first_value(user_reg_date) OVER (
               PARTITION BY user_id, order_date ORDER BY known DESC, order_item_id
           ) AS registered
    FROM ${pooled_lines}
)
SELECT known, order_item_id, basket_no,
       CASE WHEN registered IS NOT NULL THEN
           basket_no / nullif(order_date - greatest(registered, DATE '2016-04-01') + 2, 0)
       END AS rel_pfreq
FROM numbered
