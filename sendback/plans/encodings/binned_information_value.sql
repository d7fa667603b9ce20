WITH shares AS (
    SELECT measure, bin, count(*) AS n_lines, sum(returned)::BIGINT AS n_returned,
           sum(1 - returned) / (SELECT nullif(sum(1 - returned), 0) FROM known_lines) AS a,
           sum(returned) / (SELECT nullif(sum(returned), 0) FROM known_lines) AS b
    FROM ${binned_measures} JOIN ${bin_count_search} USING (measure)
    WHERE x BETWEEN low AND high
    GROUP BY measure, bin
),
scored AS (
    SELECT *, coalesce(round(ln(if(a = 0, 0.00001, a) / if(b = 0, 0.00001, b)), 4), 0) AS woe
    FROM shares
)
SELECT measure, bin, n_lines, n_returned, woe,
       coalesce(sum((a - b) * woe) OVER (PARTITION BY measure), 0) AS iv
FROM scored
