WITH kept AS (
    SELECT count(*) AS n, coalesce(sum(amount), 0) AS amount FROM silver_of_exports
)
SELECT
    'bronze_' || name AS table_name,
    (SELECT count(*) FROM landed_exports WHERE source_system = name) AS row_count,
    NULL::DECIMAL(28, 2) AS total_amount
FROM (SELECT unnest(['trx_10k', 'trx_99', 'trx_extra_10k', 'trx_small']) AS name)
UNION ALL
SELECT unnest(['silver', 'fact']), n, amount::DECIMAL(28, 2) FROM kept
UNION ALL
SELECT 'quarantine', count(reject_reason), NULL FROM judged(typed_exports)
UNION ALL
SELECT
    'copies',
    count(*) - (SELECT n FROM kept),
    (coalesce(sum(amount), 0) - (SELECT amount FROM kept))::DECIMAL(28, 2)
FROM judged(typed_exports)
WHERE reject_reason IS NULL
UNION ALL
VALUES ('dim_date', 731, NULL), ('dim_time', 1440, NULL)
UNION ALL
SELECT
    'dim_' || name,
    (
        SELECT count(DISTINCT label) FROM label_uses(silver_of_exports)
        WHERE dimension = name AND label <> ''
    ),
    NULL
FROM (SELECT unnest(['card', 'location', 'status']) AS name)
UNION ALL
SELECT mart, mart_rows, total_amount FROM mart_coverage(exports_with_time_keys)
