WITH clipped AS (SELECT *, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM ${scored_lines})
SELECT model_name, count(*) AS n_lines, avg(-ln(if(returned = 1, p, 1 - p))) AS log_loss
FROM clipped
GROUP BY model_name
