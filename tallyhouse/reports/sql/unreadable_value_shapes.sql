WITH texts AS (
    SELECT
        source_system,
        unnest(['time', 'amount', 'id']) AS column_name,
        unnest([time, amount_text, id_text]) AS text,
        unnest([happened_at IS NULL, amount IS NULL, id IS NULL]) AS is_unread
    FROM typed_bronze
)
SELECT
    source_system,
    column_name,
    translate(regexp_replace(text, '\pL+', 'a', 'g'), '012345678', '999999999') AS shape,
    count(*) AS row_count,
    min(text) AS example
FROM texts
WHERE is_unread AND text <> ''
GROUP BY ALL
