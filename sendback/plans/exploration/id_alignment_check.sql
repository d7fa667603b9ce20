WITH candidates(place, feature, candidate) AS (
    VALUES (1, 'brand_id', 'same'), (2, 'brand_id', 'minus_100'),
           (3, 'item_id', 'same'), (4, 'item_id', 'half'), (5, 'item_id', 'half_minus_1')
),
ids AS (
    SELECT 1 AS known, item_price, unnest(range(1, 6)) AS place,
           unnest([brand_id, brand_id - 100,
                   item_id, trunc(item_id / 2), trunc(item_id / 2 - 1)]) AS id
    FROM known_lines
    UNION ALL
    SELECT 0, item_price, unnest(range(1, 6)),
           unnest([brand_id, brand_id, item_id, item_id, item_id])
    FROM unknown_lines
),
profiles AS (
    SELECT known, place, id, avg(item_price) AS price,
           count(*) / sum(count(*)) OVER (PARTITION BY known, place) AS share
    FROM ids
    GROUP BY known, place, id
),
gaps AS (
    SELECT place, a.known + b.known AS in_both, abs(a.price - b.price) AS price_gap,
           abs(coalesce(a.share, 0) - coalesce(b.share, 0)) AS share_gap
    FROM (SELECT * FROM profiles WHERE known = 1) AS a
    FULL JOIN (SELECT * FROM profiles WHERE known = 0) AS b USING (place, id)
),
report AS (
    SELECT place, feature, candidate, count(in_both) AS shared_ids,
           coalesce(sum(share_gap), 0) / 2 AS share_distance, avg(price_gap) AS price_gap
    FROM candidates LEFT JOIN gaps USING (place)
    GROUP BY place, feature, candidate
),
closest AS (
    SELECT * FROM report
    QUALIFY share_distance <= min(share_distance) OVER (PARTITION BY feature) + 1e-9
)
SELECT * EXCLUDE (place), place IN (SELECT min(place) FROM closest GROUP BY feature) AS is_best
FROM report
