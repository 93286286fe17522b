-- Untrusted cities with the one that is twenty times as frequent for each slip between them.
WITH nearest AS (
    SELECT *
    FROM close_labels
    JOIN (SELECT unnest([0, 1, 2]) AS edits) ON distance <= edits
    WHERE attribute = 'city' AND label NOT IN (SELECT city_name FROM stored_dim_location)
    QUALIFY 1 = row_number() OVER (PARTITION BY label, edits ORDER BY other_rows DESC, other)
),
weighed AS (
    SELECT
        *,
        list_sort(string_split(lower(label), '')) = list_sort(string_split(lower(other), ''))
            AS same_letters,
        other_rows * if(edits < 2 OR same_letters, 20, 1) AS evidence
    FROM nearest
)
SELECT attribute, label, other AS suggested_label
FROM weighed
WHERE evidence >= 400 * label_rows
QUALIFY 1 = row_number() OVER (PARTITION BY label ORDER BY evidence DESC, other_rows DESC, other)
