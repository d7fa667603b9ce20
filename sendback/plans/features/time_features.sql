WITH spans AS (
    SELECT *, round((order_date - user_dob) / 365) AS years,
           (delivery_date - order_date)::DOUBLE AS days
    FROM ${stack_order_lines}
)
SELECT known, order_item_id,
       (dense_rank() OVER (ORDER BY order_date) - 1)::INT AS orderday,
       coalesce(years, (SELECT median(years) FROM spans)) AS age,
       (order_date - user_reg_date + 1)::INT AS clt,
       if(days < 0, (SELECT median(days) FROM spans WHERE days >= 0), days) AS delivery_time
FROM spans
