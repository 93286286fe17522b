SELECT attribute, raw_value, label, count(*) AS row_count
FROM (
    SELECT
        unnest(['status', 'card_type', 'city']) AS attribute,
        unnest([status, card_type, city]) AS raw_value,
        unnest([status_label, card_label, city_label]) AS label
    FROM labelled(bronze_rows)
)
GROUP BY ALL
