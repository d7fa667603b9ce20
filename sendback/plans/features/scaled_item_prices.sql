WITH ranges AS (
    SELECT *, min(item_price) OVER item AS low, max(item_price) OVER item AS high
    FROM ${pooled_lines}
    WINDOW item AS (PARTITION BY known, item_id)
)
SELECT known, order_item_id, item_id,
       (item_price - low) / if(high = low, 1, high - low) AS scaled_price
FROM ranges
