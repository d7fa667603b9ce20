-- Each usable stored score once, with the label of its line.
SELECT DISTINCT model_name, order_item_id, probability, returned
FROM past_scores JOIN known_lines USING (order_item_id)
WHERE probability IS NOT NULL
