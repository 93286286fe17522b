-- Silver rows three times, once with the label for each dimension.
SELECT
    unnest(['card', 'location', 'status']) AS dimension,
    unnest(['card_type', 'city', 'status']) AS attribute,
    unnest([card_type, city, status]) AS label,
    amount
FROM $rows
