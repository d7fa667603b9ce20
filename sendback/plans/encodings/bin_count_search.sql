WITH ranked AS (
    SELECT measure, x, count(*) AS n,
           row_number() OVER (PARTITION BY measure ORDER BY x) - 1 AS i,
           count(*) OVER (PARTITION BY measure) AS m
    FROM ${binned_measures}
    WHERE x IS NOT NULL
    GROUP BY measure, x
),
bins AS (
    SELECT measure, if(i = 0, 0, ceil(i * q / (m - 1)) - 1)::INT AS bin, q::INT AS n_bins,
           min(x) AS low, max(x) AS high, sum(n)::BIGINT AS n_lines, avg(x) AS bin_value
    FROM (SELECT *, unnest(range(1, 20)) AS q FROM ranked)
    GROUP BY ALL
),
sound AS (
    SELECT measure, n_bins
    FROM bins
    GROUP BY measure, n_bins
    HAVING n_bins IN (1, count(*) FILTER (n_lines > (SELECT count(*) // 20 FROM known_lines)))
)
SELECT * FROM bins
SEMI JOIN (SELECT measure, max(n_bins) AS n_bins FROM sound GROUP BY measure)
    USING (measure, n_bins)
