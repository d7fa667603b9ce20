SELECT * EXCLUDE (record_id, line_no, verdict)
FROM ${parsed_export_lines}
WHERE verdict = 'accepted'
