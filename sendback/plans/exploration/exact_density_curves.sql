-- The curves that density_compare approximates, summed over every single value.
WITH spread AS (
    SELECT *, stddev_samp(value) OVER curve * pow(count(*) OVER curve, -0.2) AS bandwidth
    FROM ${compared_values}
    WINDOW curve AS (PARTITION BY measure, known)
    QUALIFY min(value) OVER curve < max(value) OVER curve
),
points AS (
    SELECT *, low + grid_point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS grid_point FROM spread)
)
SELECT measure, known, grid_point, x, bandwidth,
       avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points
GROUP BY ALL
