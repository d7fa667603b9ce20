WITH pool AS ${pooled_lines},
grid AS (
    SELECT item_id, unnest((SELECT list(DISTINCT order_date) FROM pool)) AS order_date
    FROM (SELECT DISTINCT item_id FROM pool)
),
daily AS (
    SELECT item_id, order_date, median(item_price) AS daily_median, max(item_price) AS daily_max
    FROM grid LEFT JOIN pool USING (item_id, order_date)
    GROUP BY item_id, order_date
),
levels AS (
    SELECT *, median(daily_median) OVER frame AS median_level,
           max(daily_max) OVER frame AS max_level
    FROM daily
    WINDOW frame AS (PARTITION BY item_id ORDER BY order_date ROWS 6 PRECEDING)
)
SELECT item_id, order_date, daily_median, daily_max,
       coalesce(last_value(median_level IGNORE NULLS) OVER earlier,
                last_value(median_level IGNORE NULLS) OVER later) AS rolling_median_price,
       coalesce(last_value(max_level IGNORE NULLS) OVER earlier,
                last_value(max_level IGNORE NULLS) OVER later) AS rolling_max_price,
       max_level IS NULL AS filled
FROM levels
WINDOW earlier AS (PARTITION BY item_id ORDER BY order_date),
       later AS (PARTITION BY item_id ORDER BY order_date DESC)
