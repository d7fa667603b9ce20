SELECT known, order_item_id, item_id,
       coalesce(item_price / nullif(avg(item_price) OVER item, 0), 0) AS mean_ref_price,
       coalesce(item_price / nullif(median(item_price) OVER item, 0), 0) AS median_ref_price,
       coalesce(item_price / nullif(max(item_price) OVER item, 0), 0) AS max_ref_price
FROM ${pooled_lines}
WINDOW item AS (PARTITION BY item_id)
