SELECT order_item_id, count(*) OVER basket AS basket_lines,
       if(item_price = max(item_price) OVER basket, 1, 0) AS most_exp_item,
       if(count(*) OVER basket = 1, 1, 0) AS solo_purchase
FROM unknown_lines
WINDOW basket AS (PARTITION BY user_id, order_date)
