SELECT known, order_item_id,
       if(delivery_date IS NULL, 1, 0) AS dd_null,
       if(year(delivery_date) = 1994, 1, 0) AS dd_1994,
       if(item_size = 'unsized', 1, 0) AS unsized_dummy,
       if(order_date BETWEEN DATE '2016-06-26' AND DATE '2016-07-09', 1, 0) AS summer_sale,
       if(item_color IN ('?', 'gold', 'mahagoni', 'pallid'), 1, 0) AS color_keeper,
       if(item_color IN ('dark garnet', 'champagner', 'ingwer', 'floral',
                         'dark denim', 'dark navy'),
          1, 0) AS color_returner
FROM ${pooled_lines}
