SELECT *, 'kept' AS origin FROM known_lines ANTI JOIN line_updates USING (order_item_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, voided),
       if(order_item_id IN (SELECT order_item_id FROM known_lines), 'updated', 'inserted')
FROM ${current_messages}
WHERE NOT voided AND returned IS NOT NULL
