-- Every raw CSV line with its typed fields and its verdict.
WITH split AS (
    SELECT *, if(starts_with(file_name, 'known'), 1, 0) AS known,
           regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM export_lines
),
grouped AS (
    SELECT *, [f[1], f[4], f[7], f[9]] AS ids, [f[2], f[3], f[11], f[13]] AS dates FROM split
)
SELECT record_id, line_no, file_name, known,
       try_cast(f[1] AS BIGINT) AS order_item_id, try_cast(f[2] AS DATE) AS order_date,
       try_cast(f[3] AS DATE) AS delivery_date, try_cast(f[4] AS BIGINT) AS item_id,
       f[5] AS item_size, f[6] AS item_color, try_cast(f[7] AS BIGINT) AS brand_id,
       try_cast(f[8] AS DOUBLE) AS item_price, try_cast(f[9] AS BIGINT) AS user_id,
       f[10] AS user_title, try_cast(f[11] AS DATE) AS user_dob, f[12] AS user_state,
       try_cast(f[13] AS DATE) AS user_reg_date, try_cast(f[14] AS INT) AS returned,
       CASE
           WHEN coalesce(raw_text, '') = '' OR starts_with(raw_text, 'order_item_id,')
               THEN 'skipped'
           WHEN NOT well_quoted OR len(f) <> 13 + known THEN 'bad_shape'
           WHEN list_count(ids) < 4 OR f[2] IS NULL OR (known = 1 AND f[14] IS NULL)
               THEN 'missing_required'
           WHEN list_bool_or([NOT regexp_full_match(x, '[0-9]{1,18}') FOR x IN ids])
               OR list_bool_or([NOT regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                OR starts_with(x, '0000') OR try_cast(x AS DATE) IS NULL
                                FOR x IN dates IF x IS NOT NULL])
               OR NOT regexp_full_match(f[8], '[0-9]+([.][0-9]+)?')
               OR f[14] NOT IN ('0', '1') THEN 'bad_value'
           ELSE 'accepted'
       END AS verdict
FROM grouped
