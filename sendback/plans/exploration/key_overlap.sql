WITH ids AS (
    SELECT feature, level, bool_or(known = 1) AS in_known, bool_or(known = 0) AS in_unknown
    FROM ${pooled_levels}
    GROUP BY feature, level
)
SELECT feature, count(*) FILTER (in_known) AS n_known, count(*) FILTER (in_unknown) AS n_unknown,
       count(*) FILTER (in_known AND in_unknown) AS n_shared,
       (n_known - n_shared) / nullif(n_known, 0) AS known_only_share,
       (n_unknown - n_shared) / nullif(n_unknown, 0) AS unknown_only_share,
       n_shared / nullif(n_unknown, 0) AS overlap_share
FROM (SELECT unnest(['user_id', 'item_id', 'brand_id']) AS feature) LEFT JOIN ids USING (feature)
GROUP BY feature
