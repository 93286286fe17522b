-- Every ordered pair of labels within two edits, by brute force.
SELECT
    a.attribute,
    a.label,
    a.label_rows,
    b.label AS other,
    b.label_rows AS other_rows,
    CASE WHEN abs(len(a.coded) - len(b.coded)) <= 2 THEN levenshtein(a.coded, b.coded)::INT END
        AS distance
FROM label_frequencies a
JOIN label_frequencies b ON a.attribute = b.attribute AND a.label <> b.label
WHERE distance <= 2
