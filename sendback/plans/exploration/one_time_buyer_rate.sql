WITH lines AS (SELECT returned, count(*) OVER (PARTITION BY user_id) = 1 AS once FROM known_lines)
SELECT count(*) FILTER (once) AS n_one_time, avg(returned) FILTER (once) AS one_time_rate,
       count(*) AS n_lines, avg(returned) AS overall_rate
FROM lines
