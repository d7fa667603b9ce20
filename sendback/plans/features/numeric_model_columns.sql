-- What the encoded model tables keep of the plain ones.
SELECT * EXCLUDE (item_id, user_id, item_color, item_size, brand_id, user_state)
FROM ${build_model_tables}
