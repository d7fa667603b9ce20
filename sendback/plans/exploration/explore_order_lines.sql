WITH lines AS (
    SELECT *, delivery_date IS NULL AS undelivered,
           delivery_date = DATE '1994-12-31' AS default_delivery,
           order_date BETWEEN DATE '2016-06-26' AND DATE '2016-07-09' AS sale
    FROM known_lines
),
figures AS (
    SELECT count(*) AS known_count, avg(returned) AS return_rate,
           avg(if(undelivered, 1, 0)) AS undelivered_share,
           avg(returned) FILTER (undelivered) AS undelivered_return_rate,
           avg(if(default_delivery, 1, 0)) AS default_delivery_share,
           avg(returned) FILTER (default_delivery) AS default_delivery_return_rate,
           avg(if(sale, 1, 0)) AS sale_share, avg(returned) FILTER (sale) AS sale_return_rate,
           avg(if(user_reg_date > order_date, 1, 0)) AS new_customer_share,
           (SELECT count(*) FROM unknown_lines) AS unknown_count,
           (SELECT overlap_share FROM ${key_overlap} WHERE feature = 'user_id') AS user_overlap,
           median((order_date - user_dob) / 365)
               FILTER (user_dob NOT IN (DATE '1900-11-21', DATE '1949-11-21')) AS median_age
    FROM lines
)
SELECT * FROM figures UNPIVOT INCLUDE NULLS (figure FOR finding IN (COLUMNS(*)))
UNION ALL
SELECT 'iv_' || feature, iv FROM ${information_value}
