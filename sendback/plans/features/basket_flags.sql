SELECT known, order_item_id,
       if(item_price = max(item_price) OVER basket, 1, 0) AS most_exp_item,
       if(count(*) OVER basket = 1, 1, 0) AS solo_purchase
FROM ${pooled_lines}
WINDOW basket AS (PARTITION BY user_id, order_date)
