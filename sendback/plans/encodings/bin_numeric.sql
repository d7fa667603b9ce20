SELECT order_item_id,
       max(bin_value) FILTER (lines.measure = 'item_price') AS binned_item_price,
       max(bin_value) FILTER (lines.measure = 'clt') AS binned_clt,
       max(bin_value) FILTER (lines.measure = 'delivery_days') AS binned_delivery_days
FROM ${binned_measures} AS lines
LEFT JOIN ${bin_count_search} AS bins ON lines.measure = bins.measure AND x BETWEEN low AND high
GROUP BY order_item_id
