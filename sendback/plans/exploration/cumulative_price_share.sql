SELECT row_number() OVER (ORDER BY item_price) AS price_rank, item_price, count(*) AS n_lines,
       count(*) / (SELECT count(*) FROM known_lines) AS share,
       sum(count(*)) OVER (ORDER BY item_price) / (SELECT count(*) FROM known_lines) AS cum_share
FROM known_lines
WHERE item_price IS NOT NULL
GROUP BY item_price
