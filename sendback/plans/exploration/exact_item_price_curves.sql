-- The curves that item_price_density approximates, summed over every single price.
WITH spread AS (
    SELECT item_id, known, item_price,
           stddev_samp(item_price) OVER curve * pow(count(*) OVER curve, -0.2) AS bandwidth,
           min(item_price) OVER curve AS cheapest, max(item_price) OVER curve AS dearest
    FROM ${pooled_lines}
    WHERE item_price IS NOT NULL
    WINDOW curve AS (PARTITION BY item_id, known)
),
points AS (
    SELECT *, cheapest - 2 * bandwidth AS low, dearest + 2 * bandwidth AS high,
           low + grid_point * (high - low) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS grid_point FROM spread WHERE cheapest < dearest)
)
SELECT item_id, known, grid_point, low, high, bandwidth,
       avg(exp(-pow((x - item_price) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points
GROUP BY ALL
