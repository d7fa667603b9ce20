-- One row per line, scope and summarised measure, and a null value in every scope and measure.
WITH pool AS (SELECT * FROM ${pooled_lines} UNION ALL BY NAME SELECT unnest([0, 1]) AS known),
scoped AS (SELECT *, unnest([if(known = 1, 'known', 'unknown'), 'both']) AS scope FROM pool)
SELECT scope, unnest(['item_price', 'delivery_days', 'age', 'tenure_days', 'returned']) AS measure,
       unnest([item_price, delivery_date - order_date, (order_date - user_dob) / 365,
               order_date - user_reg_date, returned]) AS x
FROM scoped
