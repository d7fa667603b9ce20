WITH lines AS MATERIALIZED (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM ${stack_order_lines}
), measured AS (
    SELECT known, month_start, unnest(['item_price', 'clt', 'delivery_days']) AS feature,
           unnest([item_price, order_date - user_reg_date + 1, delivery_date - order_date]) AS value
    FROM lines
), edges AS (
    SELECT feature, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS ascending
        FROM measured WHERE known = 1 AND value IS NOT NULL GROUP BY feature
    )
), cells AS MATERIALIZED (
    SELECT known, month_start, feature,
           if(value IS NULL, NULL, coalesce(len([c FOR c IN cuts IF c < value]), 0))::TEXT AS cell
    FROM measured LEFT JOIN edges USING (feature)
    UNION ALL
    SELECT known, month_start,
           unnest(['brand_id', 'item_size', 'item_color', 'user_title', 'user_state']),
           unnest([brand_id::TEXT, item_size, item_color, user_title, user_state])
    FROM lines
), shares AS (
    SELECT months.month_start, feature, n_lines,
           sum(known) / any_value(n_known) AS known_share,
           count(*) FILTER (known = 0 AND cells.month_start = months.month_start) / n_lines
               AS share,
           if(known_share = 0, 1e-5, known_share) AS a, if(share = 0, 1e-5, share) AS b
    FROM cells,
         (SELECT nullif(sum(known), 0) AS n_known FROM lines),
         (SELECT month_start, count(*) AS n_lines FROM lines WHERE known = 0 GROUP BY ALL) months
    GROUP BY months.month_start, feature, n_lines, cell
)
SELECT month_start, feature, n_lines, sum((a - b) * ln(a / b)) AS drift FROM shares GROUP BY ALL
