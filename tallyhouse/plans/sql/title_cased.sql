-- Each raw text of the rows in title case.
SELECT
    raw,
    array_to_string(
        list_transform(string_split(lower(raw), ' '), lambda word: upper(word[1]) || word[2:]), ' '
    ) AS titled
FROM (SELECT DISTINCT unnest([status, card_type, city]) AS raw FROM $rows)
