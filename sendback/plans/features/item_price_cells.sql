WITH priced AS (SELECT * FROM ${pooled_lines} WHERE item_price IS NOT NULL),
grid AS (
    SELECT item_id, unnest((SELECT list(DISTINCT order_date) FROM priced)) AS order_date
    FROM (SELECT DISTINCT item_id FROM priced)
)
SELECT item_id, order_date, max(item_price) AS max_price
FROM grid LEFT JOIN priced USING (item_id, order_date)
GROUP BY item_id, order_date
