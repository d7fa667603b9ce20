WITH lines AS (
    SELECT *, (order_date - user_reg_date + 1)::INT AS clt,
           row_number() OVER (
               PARTITION BY user_id ORDER BY order_date, known DESC, order_item_id
           ) AS line_rank
    FROM ${pooled_lines}
)
SELECT known, order_item_id, item_id, if(delivery_date IS NULL, 1, 0) AS dd_null,
       round((order_date - user_dob) / 365)::INT AS age,
       (delivery_date - order_date)::INT AS delivery_time, clt, clt / line_rank AS pfreq,
       mean_ref_price, median_ref_price, max_ref_price, rolling_median_price, rolling_max_price
FROM lines
JOIN ${reference_prices} USING (known, order_item_id, item_id)
JOIN ${filled_rolling_prices} USING (item_id, order_date)
