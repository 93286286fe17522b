-- The tables that a full build on the stored dimensions makes of silver rows with their date_sk.
WITH known AS (
    SELECT dimension, label FROM label_uses($rows) WHERE label <> ''
    UNION
    SELECT dimension, label FROM stored_members
)
SELECT
    unnest(['silver', 'fact']) AS table_name,
    count(*) AS row_count,
    unnest([NULL, count(date_sk)]) AS linked_rows,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM $rows
UNION ALL
SELECT
    'dim_date',
    make_date(greatest(max(date_sk) // 10000, 2025) + 1, 1, 1)
        - make_date(least(min(date_sk) // 10000, 2024), 1, 1),
    NULL,
    NULL
FROM $rows
UNION ALL
SELECT 'dim_' || name, (SELECT count(*) FROM known WHERE dimension = name), NULL, NULL
FROM (SELECT unnest(['card', 'location', 'status']) AS name)
UNION ALL
SELECT mart, mart_rows, txn_count, total_amount FROM mart_coverage($rows)
