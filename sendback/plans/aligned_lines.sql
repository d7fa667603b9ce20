-- The labelled lines with catalogue ids.
SELECT * REPLACE (trunc(item_id / 2 - 1)::BIGINT AS item_id, brand_id - 100 AS brand_id)
FROM known_lines
