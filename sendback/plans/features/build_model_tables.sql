SELECT * EXCLUDE (order_date, delivery_date, user_dob, user_reg_date, user_title)
         REPLACE (item_price::FLOAT AS item_price, age::FLOAT AS age,
                  delivery_time::FLOAT AS delivery_time, rel_pfreq::FLOAT AS rel_pfreq,
                  mean_ref_price::FLOAT AS mean_ref_price,
                  median_ref_price::FLOAT AS median_ref_price,
                  max_ref_price::FLOAT AS max_ref_price,
                  rolling_mean_ref_price::FLOAT AS rolling_mean_ref_price,
                  rolling_median_ref_price::FLOAT AS rolling_median_ref_price,
                  rolling_max_ref_price::FLOAT AS rolling_max_ref_price)
FROM ${build_features}
