-- Both inputs under a source tag, with catalogue ids and otherwise uncleaned.
SELECT 1 AS known, * FROM ${aligned_lines}
UNION ALL BY NAME
SELECT 0 AS known, * FROM unknown_lines
