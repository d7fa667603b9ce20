WITH ids AS (
    SELECT known, item_price, unnest(['brand_id', 'item_id']) AS feature,
           unnest([brand_id, item_id]) AS key_id
    FROM ${pooled_lines}
)
SELECT feature, key_id, known, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, known) AS share,
       avg(item_price) AS mean_price, stddev_samp(item_price) AS std_price
FROM ids
GROUP BY feature, key_id, known
