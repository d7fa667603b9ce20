SELECT lines.*, dd_null, dd_1994, orderday, age, clt, delivery_time,
       rel_pfreq, most_exp_item, solo_purchase,
       unsized_dummy, summer_sale, color_keeper, color_returner,
       if(user_title = 'Family', 1, 0) AS title_family,
       if(user_title = 'Mr', 1, 0) AS title_mr,
       if(user_title = 'Mrs', 1, 0) AS title_mrs,
       if(user_title = 'not reported', 1, 0) AS title_not_reported,
       mean_ref_price, rolling_mean_ref_price, median_ref_price, rolling_median_ref_price,
       max_ref_price, rolling_max_ref_price
FROM ${stack_order_lines} AS lines
JOIN ${line_flags} USING (known, order_item_id)
JOIN ${time_features} USING (known, order_item_id)
JOIN ${purchase_frequency} USING (known, order_item_id)
JOIN ${basket_flags} USING (known, order_item_id)
JOIN ${reference_prices} USING (known, order_item_id)
JOIN ${rolling_reference_prices} USING (known, order_item_id)
