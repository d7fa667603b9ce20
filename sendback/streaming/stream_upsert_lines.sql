SELECT * EXCLUDE (update_id, changed_at, received_at, voided), update_id
FROM ${current_messages}
WHERE NOT voided
