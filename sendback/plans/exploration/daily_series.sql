WITH daily AS (
    SELECT known, order_date,
           (row_number() OVER (PARTITION BY known ORDER BY order_date) - 1)::INT AS order_day,
           count(*) AS n_lines, avg(scaled_price) AS avg_price, avg(returned) AS return_rate
    FROM ${pooled_lines} JOIN ${scaled_item_prices} USING (known, order_item_id)
    GROUP BY known, order_date
)
SELECT *,
       if(count(n_lines) OVER week = 7, avg(n_lines) OVER week, NULL) AS moving_lines,
       if(count(avg_price) OVER week = 7, avg(avg_price) OVER week, NULL) AS moving_price,
       if(count(return_rate) OVER week = 7, avg(return_rate) OVER week, NULL) AS moving_return_rate
FROM daily
WINDOW week AS (PARTITION BY known ORDER BY order_date ROWS 6 PRECEDING)
