WITH lines AS (
    SELECT *, min(record_id) OVER (PARTITION BY verdict, order_item_id) AS first_record
    FROM ${parsed_export_lines}
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'missing_required') AS missing_required,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'accepted' AND record_id > first_record) AS repeated_ids,
       min(line_no) FILTER (verdict NOT IN ('skipped', 'accepted')) AS first_bad_line
FROM lines
GROUP BY file_name
