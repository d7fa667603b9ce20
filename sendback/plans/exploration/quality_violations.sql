WITH counts AS (
    SELECT known, count(order_item_id) AS n_rows,
           count(order_item_id) FILTER (user_dob IS NULL) AS dob_missing,
           count(*) FILTER (user_dob IN (DATE '1900-11-21', DATE '1949-11-21')) AS dob_default,
           count(order_item_id) FILTER (delivery_date IS NULL) AS delivery_missing,
           count(*) FILTER (delivery_date < order_date) AS delivered_before_order,
           count(*) FILTER (user_reg_date > order_date) AS registered_after_order,
           count(order_item_id) FILTER (coalesce(item_price, 0) <= 0) AS price_unusable,
           count(*) FILTER (returned = 1 AND delivery_date IS NULL) AS returned_undelivered
    FROM (SELECT unnest([0, 1]) AS known) LEFT JOIN ${pooled_lines} USING (known)
    GROUP BY known
)
SELECT known, rule, n_lines, n_lines / nullif(n_rows, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (known, n_rows)) INTO NAME rule VALUE n_lines)
