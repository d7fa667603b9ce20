WITH merged AS (
    SELECT * REPLACE (
        if(feature = 'user_id' AND count(*) OVER (PARTITION BY feature, level) < 5,
           'misc', coalesce(level, 'nan')) AS level)
    FROM ${pooled_levels}
),
rates AS (
    SELECT *, CASE avg(returned) OVER same_level WHEN 0 THEN 0.00001 WHEN 1 THEN 0.99999
              ELSE avg(returned) OVER same_level END AS rate
    FROM merged
    WINDOW same_level AS (PARTITION BY feature, level)
),
scored AS (SELECT *, coalesce(ln((1 - rate) / rate), 0)::FLOAT AS score FROM rates),
wide AS (
    SELECT known, order_item_id,
           max(score) FILTER (feature = 'item_id') AS woe_item_id,
           max(score) FILTER (feature = 'user_id') AS woe_user_id,
           max(score) FILTER (feature = 'item_color') AS woe_item_color,
           max(score) FILTER (feature = 'item_size') AS woe_item_size,
           max(score) FILTER (feature = 'brand_id') AS woe_brand_id,
           max(score) FILTER (feature = 'user_state') AS woe_user_state
    FROM scored
    GROUP BY known, order_item_id
)
SELECT * FROM ${numeric_model_columns} JOIN wide USING (known, order_item_id)
