WITH flags AS (
    UNPIVOT (SELECT * FROM ${line_flags} JOIN ${basket_flags} USING (known, order_item_id))
    ON COLUMNS(* EXCLUDE (known, order_item_id)) INTO NAME flag VALUE flag_value
),
names AS (
    SELECT unnest(['dd_null', 'dd_1994', 'unsized_dummy', 'summer_sale', 'color_keeper',
                   'color_returner', 'most_exp_item', 'solo_purchase']) AS flag
)
SELECT flag, flag_value, count(returned) AS n_lines, count(*) FILTER (returned = 1) AS n_returned,
       avg(returned) AS return_rate,
       return_rate / (SELECT nullif(avg(returned), 0) FROM known_lines) AS lift
FROM (SELECT flag, unnest([0, 1]) AS flag_value FROM names)
LEFT JOIN (SELECT * FROM flags JOIN known_lines USING (order_item_id) WHERE known = 1)
    USING (flag, flag_value)
GROUP BY flag, flag_value
