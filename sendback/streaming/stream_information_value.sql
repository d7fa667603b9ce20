SELECT feature, count(level) AS n_levels, coalesce(sum(n_lines), 0)::BIGINT AS n_lines, iv, strength
FROM ${information_value} LEFT JOIN ${woe_map} USING (feature)
GROUP BY feature, iv, strength
