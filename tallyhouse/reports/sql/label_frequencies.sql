-- Silver's labels. DuckDB measures edits in bytes, so `coded` has one byte per character; that
-- holds for the up to 127 different characters that this statement can check.
WITH counted AS (
    SELECT attribute, label, count(*) AS label_rows, string_split(lower(label), '') AS characters
    FROM label_uses(silver_transactions)
    WHERE label <> ''
    GROUP BY attribute, label
),
alphabet AS (
    SELECT list(DISTINCT letter) AS letters FROM (SELECT unnest(characters) AS letter FROM counted)
)
SELECT
    attribute,
    label,
    label_rows,
    CASE WHEN len(letters) > 127 THEN error('too many different characters') ELSE array_to_string(
        list_transform(characters, lambda letter: chr(list_position(letters, letter))), ''
    ) END AS coded
FROM counted, alphabet
