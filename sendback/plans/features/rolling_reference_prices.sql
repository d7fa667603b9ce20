WITH pool AS ${pooled_lines},
daily AS (
    SELECT item_id, order_date, dense_rank() OVER (ORDER BY order_date) AS day_number,
           avg(item_price) AS day_mean, median(item_price) AS day_median, max(item_price) AS day_max
    FROM pool
    WHERE item_price IS NOT NULL
    GROUP BY item_id, order_date
),
levels AS (
    SELECT item_id, order_date, avg(day_mean) OVER frame AS mean_level,
           median(day_median) OVER frame AS median_level, max(day_max) OVER frame AS max_level
    FROM daily
    WINDOW frame AS (PARTITION BY item_id ORDER BY day_number RANGE 6 PRECEDING)
)
SELECT known, order_item_id, item_id,
       coalesce(item_price / nullif(mean_level, 0), 0) AS rolling_mean_ref_price,
       coalesce(item_price / nullif(median_level, 0), 0) AS rolling_median_ref_price,
       coalesce(item_price / nullif(max_level, 0), 0) AS rolling_max_ref_price
FROM pool LEFT JOIN levels USING (item_id, order_date)
