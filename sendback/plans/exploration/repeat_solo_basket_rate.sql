WITH solo AS (
    SELECT * FROM known_lines
    QUALIFY count(*) OVER (PARTITION BY user_id, order_date) = 1
        AND count(DISTINCT order_date) OVER (PARTITION BY user_id) > 1
)
SELECT count(*) AS n_baskets, count(DISTINCT user_id) AS n_users, avg(returned) AS return_rate
FROM solo
