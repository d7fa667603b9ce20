SELECT brand_id, known, count(item_price) AS n_prices, min(item_price) AS min_price,
       quantile_cont(item_price, 0.25) AS q1, median(item_price) AS median_price,
       quantile_cont(item_price, 0.75) AS q3, max(item_price) AS max_price
FROM ${pooled_lines}
GROUP BY brand_id, known
