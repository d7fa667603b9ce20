WITH scored AS (
    SELECT known, order_item_id,
           coalesce(avg(returned) OVER (PARTITION BY item_id), 0.5)::FLOAT AS ce_item_id,
           coalesce(avg(returned) OVER (PARTITION BY user_id), 0.5)::FLOAT AS ce_user_id,
           coalesce(avg(returned) OVER (PARTITION BY item_color), 0.5)::FLOAT AS ce_item_color,
           coalesce(avg(returned) OVER (PARTITION BY item_size), 0.5)::FLOAT AS ce_item_size,
           coalesce(avg(returned) OVER (PARTITION BY brand_id), 0.5)::FLOAT AS ce_brand_id,
           coalesce(avg(returned) OVER (PARTITION BY user_state), 0.5)::FLOAT AS ce_user_state
    FROM ${collapse_rare_pooled}
    JOIN (SELECT known, order_item_id, returned FROM ${pooled_lines}) USING (known, order_item_id)
)
SELECT * FROM ${numeric_model_columns} JOIN scored USING (known, order_item_id)
