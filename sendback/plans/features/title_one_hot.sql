WITH pool AS ${pooled_lines},
vocabulary AS (
    SELECT DISTINCT user_title AS title FROM pool WHERE user_title IS NOT NULL ORDER BY 1 OFFSET 1
),
entries AS (SELECT *, unnest((SELECT list(title) FROM vocabulary)) AS title FROM pool)
SELECT known, order_item_id, title,
       'title_' || replace(lower(title), ' ', '_') AS column_name,
       if(user_title = title, 1, 0) AS flag
FROM entries
