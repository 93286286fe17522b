-- Bronze rows once for each raw status, card and city that isn't blank, in lower case.
SELECT source_system, _source_file, column_name, lower(trim(raw, ' ')) AS value
FROM (
    SELECT
        source_system,
        _source_file,
        unnest(['status', 'card_type', 'city']) AS column_name,
        unnest([status, card_type, city]) AS raw
    FROM $rows
)
WHERE trim(raw, ' ') <> ''
