WITH varying AS (SELECT * FROM ${compared_values} WHERE high > low),
counts AS (
    SELECT measure, known, least(floor(50 * (value - low) / (high - low)), 49)::INT AS bin,
           count(*) AS n
    FROM varying
    GROUP BY ALL
),
totals AS (
    SELECT measure, known, low, (high - low) / 50 AS width, count(*) AS total
    FROM varying
    GROUP BY ALL
)
SELECT measure, known, bin, low + bin * width AS bin_start, coalesce(n, 0) AS n_values,
       n_values / (width * total) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin FROM totals)
LEFT JOIN counts USING (measure, known, bin)
