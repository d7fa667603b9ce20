WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
              + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM ${scored_lines}
)
SELECT model_name,
       count(*) FILTER (returned = 1) AS n_returned, count(*) FILTER (returned = 0) AS n_kept,
       (sum(mid_rank * returned) - n_returned * (n_returned + 1) / 2)
           / nullif(n_returned * n_kept, 0) AS auc
FROM ranked
GROUP BY model_name
