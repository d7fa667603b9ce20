SELECT order_date, count(*) AS n_lines, count(*) - count(delivery_date) AS n_undelivered,
       count(returned) AS n_labelled, count(*) FILTER (returned = 1) AS n_returned,
       avg(returned) AS return_rate
FROM ${stream_upsert_lines}
GROUP BY order_date
