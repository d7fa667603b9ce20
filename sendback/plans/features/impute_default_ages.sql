WITH ages AS (
    SELECT *, (order_date - user_dob) / 365 AS years,
           user_dob IS NULL OR user_dob IN (DATE '1900-11-21', DATE '1949-11-21') AS imputed
    FROM ${pooled_lines}
)
SELECT known, order_item_id,
       if(imputed, (SELECT median(years) FROM ages WHERE known = 1 AND NOT imputed), years) AS age,
       imputed
FROM ages
