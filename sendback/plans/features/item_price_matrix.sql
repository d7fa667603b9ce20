SELECT item_id, count(max_price)::INT AS priced_dates,
       list(max_price ORDER BY order_date) AS daily_max_prices
FROM ${item_price_cells}
GROUP BY item_id
