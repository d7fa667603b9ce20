-- The non-null values of the compared measures, with each measure's extremes over both inputs.
SELECT *, min(value) OVER (PARTITION BY measure) AS low,
       max(value) OVER (PARTITION BY measure) AS high
FROM (
    SELECT known, unnest(['item_price', 'user_id', 'item_id', 'brand_id', 'age', 'clt']) AS measure,
           unnest([item_price, user_id, item_id, brand_id, age,
                   order_date - user_reg_date + 1]) AS value
    FROM ${pooled_lines} JOIN ${impute_default_ages} USING (known, order_item_id)
)
WHERE value IS NOT NULL
