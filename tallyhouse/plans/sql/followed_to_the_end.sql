-- Replacements of labels, each followed to where its chain ends.
WITH RECURSIVE steps AS (
    SELECT attribute, label, suggested_label AS final_label, 1 AS taken FROM $rows
    UNION ALL
    SELECT s.attribute, s.label, r.suggested_label, taken + 1
    FROM steps s
    JOIN (SELECT * FROM $rows) r ON r.attribute = s.attribute AND r.label = s.final_label
)
SELECT attribute, label, arg_max(final_label, taken) AS final_label FROM steps GROUP BY ALL
