-- The twelve numeric features of both inputs, with statistics of the labelled lines alone.
WITH lines AS MATERIALIZED (
    SELECT *, delivery_date - order_date AS days, round((order_date - user_dob) / 365) AS years,
           count(*) OVER (PARTITION BY user_id, order_date ORDER BY known DESC) AS basket_lines
    FROM ${stack_order_lines}
), fitted AS MATERIALIZED (
    SELECT * FROM lines WHERE known = 1
), dates AS (
    SELECT own.order_date, count(DISTINCT earlier.order_date) AS orderday,
           list_reverse_sort(list(DISTINCT earlier.order_date)
                             FILTER (earlier.item_price IS NOT NULL))[:6] AS recent
    FROM (SELECT DISTINCT order_date FROM lines) own
    LEFT JOIN fitted earlier ON earlier.order_date < own.order_date
    GROUP BY own.order_date
), levels AS (
    SELECT own.known, own.order_item_id, median(other.item_price) AS median_price,
           max(other.item_price) FILTER (
               other.order_date = own.order_date OR list_contains(recent, other.order_date)
           ) AS high
    FROM lines own JOIN dates USING (order_date) LEFT JOIN fitted other USING (item_id)
    GROUP BY ALL
)
SELECT known, order_item_id, coalesce(item_price, -1)::FLOAT AS item_price, dd_null, dd_1994,
       orderday::INT AS orderday,
       coalesce(years, (SELECT median(years) FROM fitted), -1)::FLOAT AS age,
       coalesce(order_date - user_reg_date + 1, -1)::INT AS clt,
       coalesce(if(days < 0, (SELECT median(days) FROM fitted WHERE days >= 0), days), -1)::FLOAT
           AS delivery_time,
       (basket_lines = 1)::INT AS solo_purchase, summer_sale, color_returner,
       coalesce(item_price / nullif(coalesce(median_price, item_price), 0), 0)::FLOAT
           AS median_ref_price,
       coalesce(item_price / nullif(greatest(item_price, high), 0), 0)::FLOAT
           AS rolling_max_ref_price
FROM lines
JOIN dates USING (order_date)
JOIN levels USING (known, order_item_id)
JOIN ${line_flags} USING (known, order_item_id)
