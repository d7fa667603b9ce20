SELECT * EXCLUDE (record_id, line_no, file_name, verdict), record_id
FROM ${parsed_export_lines}
WHERE verdict = 'accepted'
QUALIFY record_id = max(record_id) OVER (PARTITION BY known, order_item_id)
