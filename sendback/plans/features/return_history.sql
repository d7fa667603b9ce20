SELECT known, order_item_id,
       (order_date - max(order_date) OVER user_past)::INTEGER AS days_since_purchase,
       count(returned) OVER user_past AS user_lines,
       coalesce(avg(returned) OVER user_past, 0.5) AS user_rate,
       count(returned) OVER item_past AS item_lines,
       coalesce(avg(returned) OVER item_past, 0.5) AS item_rate
FROM ${pooled_lines}
WINDOW user_past AS (PARTITION BY user_id ORDER BY order_date
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       item_past AS (PARTITION BY item_id ORDER BY order_date
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
