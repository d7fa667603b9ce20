WITH daily AS (
    SELECT item_id, order_date, dense_rank() OVER (ORDER BY order_date) AS day_number,
           count(*) AS n_prices,
           avg(item_price) AS day_mean, median(item_price) AS day_median, max(item_price) AS day_max
    FROM unknown_lines
    WHERE item_price IS NOT NULL
    GROUP BY item_id, order_date
)
SELECT item_id, order_date, n_prices, avg(day_mean) OVER frame AS rolling_mean_price,
       median(day_median) OVER frame AS rolling_median_price,
       max(day_max) OVER frame AS rolling_max_price
FROM daily
WINDOW frame AS (PARTITION BY item_id ORDER BY day_number RANGE 6 PRECEDING)
