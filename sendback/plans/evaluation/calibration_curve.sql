-- From each step's end, the next step runs to the farthest score with the lowest rate since then.
WITH RECURSIVE totals AS MATERIALIZED (
    SELECT model_name, probability,
           (sum(count(*)) OVER so_far)::BIGINT AS lines,
           (sum(sum(returned)) OVER so_far)::BIGINT AS hits
    FROM ${scored_lines}
    GROUP BY model_name, probability
    WINDOW so_far AS (PARTITION BY model_name ORDER BY probability)
), ends AS (
    SELECT DISTINCT model_name, 0 AS step, -1::DOUBLE AS above, -1::DOUBLE AS up_to,
           0::BIGINT AS lines, 0::BIGINT AS hits
    FROM totals
    UNION ALL
    SELECT model_name, step + 1, up_to, probability, later.lines, later.hits
    FROM ends JOIN totals later USING (model_name)
    WHERE probability > up_to
    QUALIFY row_number() OVER (
        PARTITION BY model_name
        ORDER BY (later.hits - ends.hits) / (later.lines - ends.lines), probability DESC
    ) = 1
)
SELECT model_name, step, min(probability) AS low, max(probability) AS high, count(*) AS n_lines,
       sum(returned)::BIGINT AS n_returned, avg(probability) AS mean_probability,
       avg(returned) AS return_rate
FROM ends JOIN ${scored_lines} USING (model_name)
WHERE probability > above AND probability <= up_to
GROUP BY model_name, step
