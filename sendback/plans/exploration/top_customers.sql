SELECT known,
       row_number() OVER (
           PARTITION BY known ORDER BY count(item_price) DESC, user_id
       )::INT AS place,
       user_id, count(item_price) AS n_prices, avg(item_price) AS mean_price,
       stddev_samp(item_price) AS std_price
FROM ${pooled_lines}
GROUP BY known, user_id
QUALIFY place <= 3
