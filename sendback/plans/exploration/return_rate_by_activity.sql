WITH customers AS (
    SELECT count(returned) AS num_trx, avg(returned) AS rate
    FROM ${pooled_lines}
    WHERE delivery_date IS NOT NULL
    GROUP BY user_id
)
SELECT num_trx, count(*) AS n_users, avg(rate) AS mean_rate FROM customers GROUP BY num_trx
