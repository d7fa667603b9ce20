-- The message that counts for each line of the change feed.
SELECT * FROM line_updates
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, update_id DESC) = 1
