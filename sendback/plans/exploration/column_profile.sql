WITH pool AS (SELECT * EXCLUDE (known) FROM ${pooled_lines}),
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM pool) ON COLUMNS(*) INTO NAME column_name VALUE n_filled
),
types AS (
    UNPIVOT (SELECT typeof(first(COLUMNS(*))) FROM pool) ON COLUMNS(*)
    INTO NAME column_name VALUE type_name
)
SELECT column_name,
       CASE type_name WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
       ELSE lower(type_name) END AS data_type,
       n_filled, (SELECT count(*) FROM pool) - n_filled AS n_missing
FROM filled JOIN types USING (column_name)
